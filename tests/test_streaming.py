"""The streaming upsert against the batch load: any arrival order, batch size or restart (rows invented)."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tessera.sources.observations import RAW_SCHEMA, clean_observations
from tessera.streaming.observations import current_readings, run_observation_upsert


def ordered(rows):
    """Rows sorted with nulls allowed."""
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))

T0 = dt.datetime(2016, 3, 1)
ARROW_SCHEMA = pa.schema(
    [("station_id", pa.string()), ("obs_date", pa.string()), ("element", pa.string()), ("value", pa.int32()),
     ("m_flag", pa.string()), ("q_flag", pa.string()), ("s_flag", pa.string()), ("obs_time", pa.string()),
     ("loaded_at", pa.timestamp("us", tz="UTC"))]
)


def _deliveries():
    rng = random.Random(11)
    rows = []
    for i in range(400):
        station = f"S{rng.randint(0, 5)}"
        day = f"2017{rng.randint(1, 12):02d}{rng.randint(1, 28):02d}"
        element = rng.choice(["TMAX", "TMIN", "PRCP"])
        time = rng.choice([None, "0700"])
        loaded = T0 + dt.timedelta(days=rng.randint(0, 900), seconds=rng.randint(0, 5))
        value = rng.choice([rng.randint(-200, 400), -9999, None]) if i % 17 == 0 else rng.randint(-200, 400)
        q_flag = "X" if i % 23 == 0 else None
        obs_date = "20170230" if i % 31 == 0 else day
        rows.append((station, obs_date, element, value, None, q_flag, "0", time, loaded))
        if i % 5 == 0:  # a later correction of the same reading
            rows.append((station, obs_date, element, rng.randint(-200, 400), None, None, "0", time, loaded + dt.timedelta(days=30)))
        if i % 7 == 0:  # an exact repeat
            rows.append(rows[-1])
    return rows


def _write_batches(spark, rows, folder, n_files, order_seed):
    """Delivered files: one Parquet file per delivery, rows in a shuffled order."""
    rng = random.Random(order_seed)
    shuffled = rows[:]
    rng.shuffle(shuffled)
    size = len(shuffled) // n_files + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(n_files):
        part = shuffled[i * size : (i + 1) * size]
        if part:
            columns = {f.name: [r[j] for r in part] for j, f in enumerate(RAW_SCHEMA.fields)}
            columns["loaded_at"] = [t.replace(tzinfo=dt.timezone.utc) for t in columns["loaded_at"]]
            table = pa.table(columns, schema=ARROW_SCHEMA)
            pq.write_table(table, f"{folder}/part-{order_seed}-{i:03d}.parquet")


def _batch_answer(spark, rows):
    clean = clean_observations(spark.createDataFrame(rows, RAW_SCHEMA))
    return ordered(clean.select("station_id", "obs_date", "element", "obs_time", "tenths", "loaded_at").collect())


def test_stream_matches_batch_in_any_order(spark, tmp_path):
    rows = _deliveries()
    want = _batch_answer(spark, rows)
    for seed, files in ((1, 7), (2, 3)):
        land = tmp_path / f"land{seed}"
        _write_batches(spark, rows, str(land), files, seed)
        got = run_observation_upsert(
            spark, str(land), str(tmp_path / f"table{seed}"), str(tmp_path / f"ck{seed}"),
            file_glob="*.parquet", max_files_per_trigger=1,
        )
        assert ordered(got.collect()) == want
        rejected = spark.read.parquet(str(tmp_path / f"table{seed}" / "rejected"))
        assert rejected.count() == sum(1 for r in rows if r[5] is not None or r[3] in (None, -9999) or r[1] == "20170230")


def test_stream_restart_neither_loses_nor_doubles(spark, tmp_path):
    rows = _deliveries()
    want = _batch_answer(spark, rows)
    half = len(rows) // 2
    land, table, ck = str(tmp_path / "land"), str(tmp_path / "table"), str(tmp_path / "ck")
    _write_batches(spark, rows[:half], land, 3, 5)
    run_observation_upsert(spark, land, table, ck, file_glob="*.parquet")
    _write_batches(spark, rows[half:], land, 3, 6)
    run_observation_upsert(spark, land, table, ck, file_glob="*.parquet")
    # a third run with nothing new changes nothing
    run_observation_upsert(spark, land, table, ck, file_glob="*.parquet")
    assert ordered(current_readings(spark, table).collect()) == want
