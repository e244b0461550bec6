from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from spanwise import Table, cli
from tests.support import SNAPSHOTS_SCHEMA, bag, spans, table


def test_durations_are_parsed_and_never_evaluated():
    assert cli.duration("days=3, hours=4") == timedelta(hours=76)
    with pytest.raises(SystemExit):
        cli.main(["merge", "id", "in", "out", "from", "to", "days=len('x')"])


def test_repair_with_time_format_and_offset(spark, tmp_path, capsys):
    source = tmp_path / "stock.csv"
    source.write_text(
        "K,Since,Until,V\n"
        "1,2021-03-07 02:30:00,2021-04-25 02:30:00,a\n"
        "1,2021-04-04 02:30:00,2021-04-11 02:30:00,b\n"
    )
    paths = [str(source), str(tmp_path / "final.csv")]
    cli.main(["repair", "K", *paths, "Since", "Until", "%Y-%m-%d %H:%M:%S", "days=7"])
    assert (tmp_path / "final.csv").read_text() == (
        "K,Since,Until,V\n"
        "1,2021-03-07 02:30:00,2021-03-28 02:30:00,a\n"
        "1,2021-04-04 02:30:00,2021-04-11 02:30:00,b\n"
        "1,2021-04-18 02:30:00,2021-04-25 02:30:00,a\n"
    )
    assert "1 fixes in 2 records" in capsys.readouterr().out


def test_build_and_merge(spark, tmp_path):
    snapshots_path, history_path, merged_path = (
        str(tmp_path / name) for name in ("dumps", "built", "merged")
    )
    rows = [
        (1, "a", 1, 0),
        (1, "z", 2, 0),
        (1, "a", 2, 1),
        (1, "b", 3, 0),
        (1, "a", 4, 0),
    ]
    table(spark, rows, SNAPSHOTS_SCHEMA).write.parquet(snapshots_path)
    cli.main(["build", "id", snapshots_path, history_path, "day", "--revision", "load"])
    cli.main(
        ["merge", "id", history_path, merged_path, "valid_from", "valid_to", "days=2"]
    )
    assert bag(spark.read.parquet(history_path)) == Counter(spans("a1-2 b3-3 a4-4"))
    assert bag(spark.read.parquet(merged_path)) == Counter(spans("a1-4 b3-3"))


def test_in_place_merge_supports_parquet_directories_and_tables(spark, tmp_path):
    df = table(spark, spans("a1-3 a3-5"))
    parquet_path = f"{tmp_path}/plain"
    target_table = Table(spark, tmp_path / "stored")
    df.write.parquet(parquet_path)
    target_table.replace(df)
    for path in (parquet_path, target_table.path):
        cli.main(["merge", "id", path, path, "valid_from", "valid_to", "--replace"])
    assert (
        bag(spark.read.parquet(parquet_path))
        == bag(target_table.read())
        == Counter(spans("a1-5"))
    )


def test_lists_and_runs_builtin_queries(spark, data_root, tmp_path, capsys):
    cli.main(["list"])
    assert "repair_summary: Total the fixes" in capsys.readouterr().out
    output = str(tmp_path / "summary")
    cli.main(["query", "repair_summary", str(data_root / "sf0.001"), output])
    assert spark.read.parquet(output).first().total_fixes > 0
