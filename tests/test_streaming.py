import datetime as dt
import os

import pyarrow.parquet as pq
from ledgerlens.plans.aml import rules
from ledgerlens.streaming import store

from .oracle import spark_rows


def _split_feed(src_dir, dst_dir, name, parts):
    """Copy a table into a folder of `parts` files, in the table's arrival order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"))
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}.parquet", f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def _stage(src_dir, dst_dir, parts, first):
    """A copy of the table folder whose feed files arrive in two rounds."""
    for f in os.listdir(src_dir):
        if f.endswith(".parquet") and f not in ("txn_log.parquet", "alert_triage.parquet"):
            os.symlink(os.path.join(src_dir, f), os.path.join(dst_dir, f))
    pending = []
    for name in ("txn_log", "alert_triage"):
        files = _split_feed(src_dir, dst_dir, name, parts)
        for i, (path, tbl) in enumerate(files):
            if i < first:
                pq.write_table(tbl, path)
                os.utime(path, (1_000_000 + i, 1_000_000 + i))
            else:
                pending.append((i, path, tbl))
    return pending


def _release(pending):
    for i, path, tbl in pending:
        pq.write_table(tbl, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _same_rows(got, parts):
    want = parts[0].select(*got.columns)
    for part in parts[1:]:
        want = want.unionByName(part.select(*got.columns))
    assert spark_rows(got) == spark_rows(want)


def test_batch_table_keeps_rows_and_not_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "CYCLE", 3)
    path = str(tmp_path / "t")
    files = lambda: sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)
    counts = []
    for batch in range(12):
        for _ in range(1 + (batch in (3, 7))):  # these batches are replayed, each time by a new run
            table = store.BatchTable(spark, path, "x long, at date", "at")
            assert sorted(r.x for r in table.read(batch).collect()) == list(range(batch))
            table.write(spark.createDataFrame([(batch, dt.date(2025, 1, 1 + batch % 2))], "x long, at date"), batch)
        assert sorted((r.x, r.batch_id) for r in table.read().collect()) == [(k, k) for k in range(batch + 1)]
        counts.append(files())
    assert counts[-1] <= max(counts[:6]) + 1
