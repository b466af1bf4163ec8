"""Plain-Python versions of queries, used as independent checks."""

from __future__ import annotations

import json


def fold_backfill(payloads, ledger_rows):
    """Run the ledger rule once per distinct valid response, in fetch order."""
    totals = {}
    for r in ledger_rows:
        t = totals.setdefault((r["account_id"], r["appid"]), {"sum": [None] * 4, "max": None})
        for i, c in enumerate(("playtime", "playtime_windows", "playtime_mac", "playtime_linux")):
            if r[c] is not None:
                t["sum"][i] = (t["sum"][i] or 0) + r[c]
        if r["rtime_last_played"] is not None:
            t["max"] = r["rtime_last_played"] if t["max"] is None else max(t["max"], r["rtime_last_played"])
    need = ("appid", "name", "img_icon_url", "playtime_forever", "playtime_windows_forever",
            "playtime_mac_forever", "playtime_linux_forever", "rtime_last_played")
    best = {}
    for p in payloads:
        if p["kind"] != "owned_games" or p["http_status"] != 200:
            continue
        try:
            body = json.loads(p["body"])
        except (TypeError, ValueError):
            continue
        games = body.get("response", {}).get("games") if isinstance(body, dict) and isinstance(body.get("response"), dict) else None
        if not isinstance(games, list) or any(not isinstance(g, dict) or any(k not in g for k in need) for g in games):
            continue
        key = (p["account_id"], p["fetched_at"])
        if key not in best or p["payload_id"] > best[key][0]:
            best[key] = (p["payload_id"], games)
    out = []
    for (account, fetched), (_, games) in sorted(best.items()):
        last = {}
        for g in games:
            last[None if g["appid"] is None else str(g["appid"])] = g
        for appid, g in last.items():
            t = totals.get((account, appid))
            time = g["rtime_last_played"]
            if t is None or t["max"] is None or (time is not None and time != t["max"]):
                cur = [g["playtime_forever"], g["playtime_windows_forever"], g["playtime_mac_forever"], g["playtime_linux_forever"]]
                if t is None:
                    t = totals[(account, appid)] = {"sum": [None] * 4, "max": None}
                deltas = [c if (c is None or s is None) else c - s for c, s in zip(cur, t["sum"])]
                out.append((account, appid, fetched, g["name"], *deltas, time))
                for i, d in enumerate(deltas):
                    if d is not None:
                        t["sum"][i] = (t["sum"][i] or 0) + d
                if time is not None:
                    t["max"] = time if t["max"] is None else max(t["max"], time)
    return sorted(out, key=repr)
