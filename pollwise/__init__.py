"""pollwise: Spark jobs for data collected by polling web services.

Three families of landed data are handled:

* ranked repository boards (HTML pages) and repository detail / summary
  responses, kept as daily rank slices and a repository table;
* game-library snapshots (JSON), turned into an append-only play ledger of
  time gained since the last record;
* cloud-instance listings (JSON), from which idle instances are picked and
  turned into an action plan.

Every operator is a DataFrame transformation; jobs in ``pollwise.plans`` wire
operators to tables and sinks, and ``pollwise.streaming`` keeps the
incremental ones current as responses land.
"""

__version__ = "0.1.0"
