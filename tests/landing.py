"""Build small landing zones for tests from Python records."""

from __future__ import annotations

import json
import os


def write_zone(zone: str, tables: dict[str, list[dict]], landed_at: str = "2024-03-15T08:00:00Z") -> str:
    """Write each table's records as JSON Lines under ``zone``; records
    without ``landed_at`` get the given landing time."""
    os.makedirs(zone, exist_ok=True)
    for table, records in tables.items():
        with open(os.path.join(zone, f"{table}.jsonl"), "w", encoding="utf-8") as out:
            for rec in records:
                row = dict(rec)
                row.setdefault("landed_at", landed_at)
                out.write(json.dumps(row, ensure_ascii=False) + "\n")
    return zone


def write_runs(zone: str, table: str, runs: list[tuple[str, list[dict]]]) -> str:
    """Write a landed table as a folder of JSON files, one file per landing
    run, so it can be read as a batch or as a stream of files."""
    folder = os.path.join(zone, table)
    os.makedirs(folder, exist_ok=True)
    for i, (landed_at, records) in enumerate(runs):
        with open(os.path.join(folder, f"run-{i:04d}.json"), "w", encoding="utf-8") as out:
            for rec in records:
                row = dict(rec)
                row["landed_at"] = landed_at
                out.write(json.dumps(row, ensure_ascii=False) + "\n")
    return folder
