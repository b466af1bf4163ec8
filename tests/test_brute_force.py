"""Queries without reference SQL, checked against plain-Python versions on small tables."""

from __future__ import annotations

import base64
import binascii
import html as htmllib
import json
import math
import re
from collections import defaultdict

import pytest

from pollwise.plans import ledger, repos, trending
from pollwise.sources.tables import read_table
from tests.brute import fold_backfill
from tests.support import tables_dir

SCALES = ["sf0.001", "sf0.01"]


def _rows(spark, scale, name):
    return [r.asDict() for r in read_table(spark, tables_dir(scale), name).collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_cotrending_components_match_union_find(spark, scale):
    ranks = _rows(spark, scale, "daily_ranks")
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in ranks:
        if r["sort_index"] is not None and r["sort_index"] <= 3:
            key = r["repository_name"].lower()
            parent.setdefault(key, key)
            groups[(r["spoken_language"], r["language"], r["date"])].append(key)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for node in parent:
        comp[find(node)].append(node)
    expected = {}
    for nodes in comp.values():
        root = min(nodes)
        for n in nodes:
            expected[n] = (root, len(nodes))
    got = {r.repository_key: (r.component, r.component_size) for r in trending.cotrending_components(spark, tables_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_trending_within_bounds(spark, scale):
    exact = defaultdict(set)
    listings = defaultdict(int)
    for r in _rows(spark, scale, "daily_ranks"):
        k = (r["spoken_language"], r["language"], r["date"].replace(day=1))
        exact[k].add(r["repository_name"].lower())
        listings[k] += 1
    got = {(r.spoken_language, r.language, r.month): (r.distinct_repositories, r.listings)
           for r in trending.approx_distinct_trending(spark, tables_dir(scale)).collect()}
    assert set(got) == set(exact)
    for k, (est, n) in got.items():
        true = len(exact[k])
        assert n == listings[k]
        assert est == true if true < 100 else abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_equals_run_by_run_fold(spark, scale):
    expected = fold_backfill(_rows(spark, scale, "library_payloads"), _rows(spark, scale, "play_ledger"))
    got = sorted((tuple(r) for r in ledger.ledger_backfill(spark, tables_dir(scale)).collect()), key=repr)
    assert got == expected


_ISO_Z = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


@pytest.mark.parametrize("scale", SCALES)
def test_detail_rejects_match_python_rules(spark, scale):
    rows = sorted(_rows(spark, scale, "repo_payloads"), key=lambda r: (r["repo_name"].lower(), r["fetched_at"], r["payload_id"]))
    expected = {}
    for i, r in enumerate(rows):
        if r["kind"] != "repo":
            continue
        nxt = rows[i + 1] if i + 1 < len(rows) and rows[i + 1]["repo_name"].lower() == r["repo_name"].lower() else None
        try:
            body = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            body = None
        obj = isinstance(body, dict)
        if obj and "message" in body:
            expected[r["payload_id"]] = "message"
        elif r["http_status"] != 200:
            expected[r["payload_id"]] = "status"
        elif not obj:
            expected[r["payload_id"]] = "bad_json"
        elif not all(isinstance(body.get(k), str) and _ISO_Z.match(body[k]) for k in ("pushed_at", "created_at")):
            expected[r["payload_id"]] = "bad_time"
        else:
            content = None
            if nxt is not None and nxt["kind"] == "readme" and nxt["http_status"] == 200:
                try:
                    rb = json.loads(nxt["body"])
                    content = rb.get("content") if isinstance(rb, dict) and isinstance(rb.get("content"), str) else None
                except ValueError:
                    content = None
            if content is None:
                expected[r["payload_id"]] = "no_readme"
            else:
                try:
                    base64.b64decode("".join(content.split()), validate=True).decode("utf-8")
                except (binascii.Error, UnicodeDecodeError):
                    expected[r["payload_id"]] = "bad_readme"
    got = {r.payload_id: r.reason for r in repos.repo_detail_rejects(spark, tables_dir(scale)).collect()}
    assert got == expected


_ARTICLE = re.compile(r"<article\b([^>]*)>(.*?)</article>", re.S)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)')""")
_TAG_OPEN = re.compile(r"<(\w+)\b([^>]*)>")


def _classes(attrs):
    m = _CLASS.search(attrs)
    return (m.group(1) or m.group(2) or "").split() if m else []


def _text_of(html, start):
    """Text of the element opening at ``start``, up to its matching close of the same name."""
    m = _TAG_OPEN.match(html, start)
    tag = m.group(1)
    depth, pos = 1, m.end()
    pattern = re.compile(rf"<(/?){tag}\b[^>]*>")
    while depth:
        n = pattern.search(html, pos)
        depth += -1 if n.group(1) else 1
        pos = n.end()
        if depth == 0:
            inner = html[m.end():n.start()]
    return htmllib.unescape(re.sub(r"<[^>]+>", "", inner))


def _regex_cards(html):
    if html is None:
        return "no_cards", []
    cards = []
    for m in _ARTICLE.finditer(html):
        if "Box-row" not in _classes(m.group(1)):
            continue
        body = m.group(2)
        offset = m.start(2)
        h2 = re.search(r"<h2\b[^>]*>(.*?)</h2>", body, re.S)
        link = re.search(r"<a\b([^>]*)>", h2.group(1)) if h2 else None
        href = re.search(r'href="([^"]*)"', link.group(1)) if link else None
        muted = [t for t in _TAG_OPEN.finditer(body) if t.group(1) == "a" and {"Link", "Link--muted"} <= set(_classes(t.group(2)))]
        lang = next((t for t in _TAG_OPEN.finditer(body) if 'itemprop="programmingLanguage"' in t.group(2)), None)
        today = next((t for t in _TAG_OPEN.finditer(body) if "float-sm-right" in _classes(t.group(2))), None)
        def number(t):
            s = re.sub(r"[\s,]", "", _text_of(html, offset + t.start()))
            return int(s) if s.isascii() and s.isdigit() else None
        stars = number(muted[0]) if len(muted) > 0 else None
        forks = number(muted[1]) if len(muted) > 1 else None
        gained = 0
        if today is not None:
            run = re.search(r"[0-9,]+", _text_of(html, offset + today.start()))
            gained = None if run and not re.search(r"[0-9]", run.group(0)) else (int(run.group(0).replace(",", "")) if run else 0)
        if href is None or stars is None or forks is None or gained is None:
            return "malformed_card", []
        language = _text_of(html, offset + lang.start()).strip() if lang else ""
        cards.append((len(cards) + 1, href.group(1).lstrip("/"), language, stars, forks, gained))
    return ("no_cards", []) if not cards else (None, cards)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cards_match_regex_extraction(spark, scale):
    expected_cards, expected_rejects = set(), {}
    for p in _rows(spark, scale, "board_pages"):
        if p["http_status"] != 200:
            expected_rejects[p["page_id"]] = "status"
            continue
        reason, cards = _regex_cards(p["html"])
        if reason:
            expected_rejects[p["page_id"]] = reason
        expected_cards |= {(p["page_id"], *c) for c in cards}
    got_cards = {
        (r.page_id, r.sort_index, r.repository_name, r.repo_language, r.star_num, r.fork_num, r.repo_star_today)
        for r in trending.extract_board_cards(spark, tables_dir(scale)).collect()
    }
    got_rejects = {r.page_id: r.reason for r in trending.board_page_rejects(spark, tables_dir(scale)).collect()}
    assert got_rejects == expected_rejects
    assert got_cards == expected_cards


def _cards(spark, scale):
    return [r.asDict() for r in trending.extract_board_cards(spark, tables_dir(scale)).collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_merge_trending_stats_matches_python(spark, scale):
    cards = sorted(_cards(spark, scale), key=lambda c: (c["fetched_at"], c["page_id"], c["sort_index"]))
    by_name = defaultdict(list)
    for c in cards:
        by_name[c["repository_name"].lower()].append(c)
    stored = {r["name"].lower(): r for r in _rows(spark, scale, "repositories")}
    expected = {}
    for key, row in stored.items():
        row = dict(row)
        cs = by_name.get(key)
        if cs:
            row["star_num"], row["fork_num"] = cs[-1]["star_num"], cs[-1]["fork_num"]
            row["top_in_trending"] = min([row["top_in_trending"]] + [c["sort_index"] for c in cs])
            days = {c["date"] for c in cs}
            row["in_trending_time"] += len({d for d in days if row["last_in_trending"] is None or d > row["last_in_trending"]})
            row["last_in_trending"] = max([row["last_in_trending"]] + list(days))
        expected[row["name"]] = row
    for key, cs in by_name.items():
        if key in stored:
            continue
        days = {c["date"] for c in cs}
        row = {c: None for c in _rows(spark, "sf0.001", "repositories")[0]}
        row.update(
            name=cs[0]["repository_name"], language=cs[0]["repo_language"], star_num=cs[-1]["star_num"],
            fork_num=cs[-1]["fork_num"], first_in_trending=min(days), last_in_trending=max(days),
            top_in_trending=min(c["sort_index"] for c in cs), in_trending_time=len(days),
        )
        expected[row["name"]] = row
    got = {r["name"]: r.asDict() for r in trending.merge_trending_stats(spark, tables_dir(scale)).collect()}
    assert got.keys() == expected.keys()
    for name, row in got.items():
        assert row == expected[name], name


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_replace_rank_slices_matches_python(spark, scale):
    newest = {}
    for c in _cards(spark, scale):
        s = (c["spoken_language"], c["board_language"], c["date"])
        order = (c["fetched_at"], c["page_id"])
        if s not in newest or order > newest[s][0]:
            newest[s] = (order, [])
        if newest[s][0] == order:
            newest[s][1].append((c["repository_name"], c["sort_index"], c["star_num"], c["repo_star_today"]))
    expected = set()
    for r in _rows(spark, scale, "daily_ranks"):
        if (r["spoken_language"], r["language"], r["date"]) not in newest:
            expected.add(tuple(r.values()))
    for (sl, lang, day), (_, rows) in newest.items():
        expected |= {(sl, lang, day, name, idx, star, today) for name, idx, star, today in rows}
    got = {tuple(r) for r in trending.replace_rank_slices(spark, tables_dir(scale)).collect()}
    assert got == expected
