"""Streaming jobs against their batch or sequential equivalents."""

import pyarrow.parquet as pq

from adpulse.plans import spend
from adpulse.sources.store import TableStore
from adpulse.streaming import cost_import, state_log
from tests.conftest import data_root


def sequential_state_log(events):
    """The state log taken one event at a time in arrival (id) order."""
    kept, seen, out = {}, {}, []
    for e in sorted(events, key=lambda e: e["id"]):
        if e["kind"] != "state" or e["state"] is None:
            continue
        v = e["vpn_id"]
        if v in seen and e["id"] <= seen[v]:
            continue
        seen[v] = e["id"]
        last = kept.get(v)
        if last is not None and e["created_at"] < last[1]:
            continue
        if last is None or e["state"] != last[0]:
            out.append((e["id"], v, e["state"], None if last is None else last[0]))
        kept[v] = (e["state"], e["created_at"])
    return sorted(out)


def test_stream_state_log_matches_sequential(spark):
    root = data_root("odd")
    events = pq.read_table(f"{root}/device_event.parquet").to_pylist()
    got = sorted((r.event_id, r.vpn_id, r.state, r.prev_state)
                 for r in state_log.stream_state_transitions(spark, root).collect())
    assert got == sequential_state_log(events)


def test_stream_import_equals_batch_import(spark):
    root = data_root("sf0.01")
    streamed = sorted(map(tuple, cost_import.stream_import_cost_reports(spark, root).collect()), key=repr)
    batch = sorted(map(tuple, spend.import_cost_reports(spark, root).collect()), key=repr)
    assert streamed == batch


def _split(table, folder, parts, upto):
    """Write rows of a table in id order as numbered files (first `upto`)."""
    import os

    import pyarrow as pa
    rows = table.to_pylist()
    os.makedirs(folder, exist_ok=True)
    size = len(rows) // parts + 1
    for i in range(upto):
        chunk = rows[i * size:(i + 1) * size]
        pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), f"{folder}/part-{i}.parquet")


def test_stream_state_log_across_batches_and_restart(spark, tmp_path):
    root = data_root("odd")
    events = pq.read_table(f"{root}/device_event.parquet").sort_by("id")
    src = str(tmp_path / "src")
    _split(events, f"{src}/device_event.parquet", 4, 2)
    folder = str(tmp_path / "job")
    state_log.run_state_log(spark, src, folder, max_files=1)
    _split(events, f"{src}/device_event.parquet", 4, 4)
    got = sorted((r.event_id, r.vpn_id, r.state, r.prev_state)
                 for r in state_log.run_state_log(spark, src, folder, max_files=1).collect())
    assert got == sequential_state_log(events.to_pylist())


def test_stream_import_across_batches_and_restart(spark, tmp_path):
    import os
    root = data_root("sf0.1")
    lines = pq.read_table(f"{root}/cost_report_line.parquet").sort_by([("file_id", "ascending"),
                                                                        ("line_no", "ascending")])
    src = str(tmp_path / "src")
    os.makedirs(src)
    for n in ["adgroup", "account"]:
        pq.write_table(pq.read_table(f"{root}/{n}.parquet"), f"{src}/{n}.parquet")
    by_file = {}
    for r in lines.to_pylist():
        by_file.setdefault(r["file_id"], []).append(r)
    files = sorted(by_file)
    import pyarrow as pa
    os.makedirs(f"{src}/cost_report_line.parquet")
    for i, chunk in enumerate([files[:12], files[12:24], files[24:]]):
        rows = [r for f in chunk for r in by_file[f]]
        pq.write_table(pa.Table.from_pylist(rows, schema=lines.schema), f"{src}/cost_report_line.parquet/part-{i}.parquet")
        if i == 1:
            cost_import.run_cost_import_stream(spark, src, str(tmp_path / "job"), max_files=1)
    cost_import.run_cost_import_stream(spark, src, str(tmp_path / "job"), max_files=1)
    streamed = spend.stored_cost_rows(TableStore(spark, str(tmp_path / "job" / "tables"))).read().collect()
    batch = spend.import_cost_reports(spark, root).collect()
    assert sorted(map(tuple, streamed), key=repr) == sorted(map(tuple, batch), key=repr)
    manifest = spark.read.parquet(str(tmp_path / "job" / "manifest")).select("file_id").collect()
    assert sorted(r.file_id for r in manifest) == files


def _arrive(spark, src, name, *files):
    """Store each list of rows (column -> value, others null) as a Parquet file of table `name`."""
    from adpulse.schemas import TABLES
    schema = TABLES[name]
    for rows in files:
        values = [tuple(row.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(f"{src}/{name}.parquet")


def _batches(folder):
    import os
    return [n for n in os.listdir(f"{folder}/checkpoint/commits") if not n.startswith(".")]


def test_import_takes_a_backlog_in_one_batch(spark, tmp_path):
    """An upload whose lines were stored in two files is judged as a whole. Its text is made up for the test."""
    src, folder = str(tmp_path / "src"), str(tmp_path / "job")
    texts = ["Day,Campaign,Ad group,Cost", "2026-10-13,c,a,1.5", "2026-10-14,c,a,2.5"]
    lines = [{"file_id": 1, "line_no": i + 1, "text": text, "account_id": 5, "account_type": "adwords", "date_format": "Y-m-d"}
             for i, text in enumerate(texts)]
    _arrive(spark, src, "cost_report_line", lines[:2], lines[2:])
    for name in ["adgroup", "account"]:
        _arrive(spark, src, name, [])
    rows = spend.stored_cost_rows(cost_import.run_cost_import_stream(spark, src, folder).store).read().collect()
    assert sorted((str(r.date), float(r.cost)) for r in rows) == [("2026-10-13", 1.5), ("2026-10-14", 2.5)]
    assert len(_batches(folder)) == 1


def test_state_log_takes_a_backlog_in_id_order(spark, tmp_path):
    """Files that arrived together may hold a device's events in any order."""
    import datetime as dt
    src, folder = str(tmp_path / "src"), str(tmp_path / "job")
    events = [{"id": i, "vpn_id": 7, "kind": "state", "state": s, "created_at": dt.datetime(2026, 10, i)}
              for i, s in enumerate(["Ready", "Lost", "Ready"], 1)]
    _arrive(spark, src, "device_event", [events[2]], [events[0]], [events[1]])
    got = sorted((r.event_id, r.state, r.prev_state) for r in state_log.run_state_log(spark, src, folder).collect())
    assert got == [(1, "Ready", None), (2, "Lost", "Ready"), (3, "Ready", "Lost")]
    assert len(_batches(folder)) == 1
