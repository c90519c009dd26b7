"""Split a table into several files that arrive one at a time in a folder."""

from __future__ import annotations

import os
import time

import duckdb


def split_table(source_dir: str, table: str, order_by: str, parts: int, dest: str) -> list[str]:
    """Write ``table`` as ``parts`` files in ``order_by`` order; return their paths (not yet in ``dest``)."""
    staging = os.path.join(dest, "_staging")
    os.makedirs(staging, exist_ok=True)
    con = duckdb.connect()
    src = os.path.join(source_dir, f"{table}.parquet")
    paths = []
    for i in range(parts):
        path = os.path.join(staging, f"{table}-{i:03d}.parquet")
        con.execute(
            f"""COPY (SELECT * EXCLUDE (_rn, _part) FROM (
                    SELECT *, row_number() OVER (ORDER BY {order_by}) AS _rn,
                           ntile({parts}) OVER (ORDER BY {order_by}) AS _part
                    FROM read_parquet('{src}')) WHERE _part = {i + 1} ORDER BY _rn)
                TO '{path}' (FORMAT parquet)"""
        )
        paths.append(path)
    return paths


def deliver(paths: list[str], dest: str) -> None:
    """Move files into ``dest`` in order, with rising modification times."""
    for p in paths:
        target = os.path.join(dest, os.path.basename(p))
        os.replace(p, target)
        now = time.time()
        os.utime(target, (now, now))
        time.sleep(0.05)
