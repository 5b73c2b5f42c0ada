from tapeline import schemas
from tapeline.cli import main
from tapeline.plans.catalog import discover_plans
from tests.rows import create_df, values


def test_feed_end_to_end_from_publish_to_maintenance(spark, site, tmp_path, capsys):
    ticks = [
        ("AAPL", 101.254, 300, 1704067200.75),
        ("AAPL", 102.0, 5, 1704067201.0),
    ] * 2
    create_df(spark, schemas.TICK, ticks).write.parquet(str(tmp_path / "ticks"))

    main(
        [
            "publish",
            site.root,
            "--ticks",
            str(tmp_path / "ticks"),
            "--symbols",
            "MSFT",
            "AAPL",
        ]
    )
    main(["consume", site.root, "--once"])
    main(["serve", site.root, "--once", "--symbols", "AAPL"])
    assert values(site.outbox.read(), "phase", "seq") == [
        ("history", seq) for seq in range(4)
    ]

    main(["sweep", site.root, "--max-length", "3"])
    assert "superseded" in capsys.readouterr().out
    main(["feed", site.root, "AAPL"])
    assert capsys.readouterr().out.count("Price: $101.25 | Volume: 300") == 1

    main(["dedupe", site.root])
    main(["backfill", site.root])
    assert values(site.archive.read(), "price", "copy_count") == [
        (101.25, 2),
        (102.0, 2),
    ]


def test_lists_and_runs_plans(spark, data_root, tmp_path, capsys):
    main(["plans"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_plans())
    main(
        [
            "run",
            "latest_quote",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "quotes"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "quotes")).count() > 0
