"""End-to-end tests for the jobs and CLI: reruns, failure recovery and persisted outputs."""

import json
from pathlib import Path

import pytest

from starcart import cli, schemas
from starcart.model.dating import DEFAULT_BACKFILL, Backfill
from starcart.model.shop import Shop
from starcart.plans import chain, consolidate, load, queries
from starcart.plans.refresh import refresh_star
from starcart.quality.queries import dedupe_carts
from starcart.sources.download import IncompleteDownload
from starcart.sources.responses import read_responses
from tests import shops
from tests.support import (
    Stopped,
    at,
    cart,
    line,
    response,
    rows,
    sorted_rows,
    stop,
    write_shop,
)


@pytest.fixture
def landing(tmp_path):
    """A landing directory for the handcrafted shop, with a fake HTML error as carts page 2."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in schemas.COLLECTIONS:
        body = json.dumps({name: shops.make_handcrafted_tables()[f"raw_{name}"]})
        (landing_dir / f"{name}-1.json").write_text(body)
    (landing_dir / "carts-2.json").write_text("<html>busy</html>")
    return str(landing_dir)


def test_strict_refresh_fails_before_writing_tables(spark, landing, tmp_path):
    with pytest.raises(IncompleteDownload, match="carts 2"):
        refresh_star(
            read_responses(spark, landing), f"{tmp_path}/csv", Backfill(), strict=True
        )
    assert [path.name for path in (tmp_path / "csv").iterdir()] == ["audit"]


def read_exported_bytes(export_dir):
    return {path: path.read_bytes() for path in export_dir.glob("*/*.csv")}


def test_incomplete_download_preserves_previous_export(spark, landing, tmp_path):
    def refresh(**options):
        return refresh_star(
            read_responses(spark, landing), str(output_dir), Backfill(), **options
        )

    output_dir = tmp_path / "csv"
    refresh()
    before = read_exported_bytes(output_dir)
    Path(landing, "carts-2.json").write_text("")
    with pytest.raises(IncompleteDownload, match="carts 2"):
        refresh(strict=True)
    Path(landing, "users-1.json").unlink()
    Path(landing, "carts-1.json").write_text("")
    with pytest.raises(IncompleteDownload, match="users, carts"):
        refresh()
    assert before and read_exported_bytes(output_dir) == before


def test_refresh_attempts_publish_only_after_all_collections_arrive(spark, tmp_path):
    def make_response(minute, *args, **kwargs):
        return response(minute, *args, **kwargs) | {"fetchedAt": at(minutes=minute)}

    carts_json = json.dumps({"carts": [cart(1, 1, line(1, 2))]})
    responses = [
        make_response(1, "products", 1, '{"products": [{"id": 1}]}'),
        make_response(2, "carts", 1, carts_json),
        make_response(3, "carts", 2, None, status=429),
        make_response(4, "users", 1, '{"users": []}'),
        make_response(5, "carts", 2, carts_json),
        make_response(6, "reviews", 1, "{}"),
    ]
    incomplete_shop = write_shop(tmp_path / "early", api_responses=responses[:3])
    attempts_df = queries.refresh_when_complete(
        spark, incomplete_shop, f"{tmp_path}/csv"
    )
    assert (
        rows(attempts_df, "published") == [(False,)] * 2
        and not (tmp_path / "csv").exists()
    )

    complete_shop = write_shop(tmp_path / "late", api_responses=responses)
    assert rows(
        queries.refresh_when_complete(spark, complete_shop, f"{tmp_path}/csv")
    ) == [
        (at(minutes=1), "users,carts", 0, False, None, None, None, None),
        (at(minutes=4), "", 1, True, 1, 0, 1, 20.0),
        (at(minutes=5), "", 0, True, 1, 0, 2, 40.0),
    ]


def test_reloading_shop_overwrites_only_its_rows(spark, hand_shop, tmp_path):
    def make_csv_export(file_id, table_name, *records):
        content = "\n".join([",".join(schemas.STAR_TABLES[table_name].names), *records])
        return {"file_id": file_id, "table_name": table_name, "content": content}

    files = [
        make_csv_export(10, "dim_produtos", "1,,later file"),
        make_csv_export(9, "dim_produtos", ",,no id", "1,,first", "1,,second"),
        make_csv_export(1, "fato_vendas", "1,2024-12-31,1,1,1,1,0,1,0,2.5"),
        {"file_id": 2, "table_name": "fato_vendas", "content": "wrong;header"},
    ]
    archive = write_shop(tmp_path / "old", csv_exports=files)
    combined = consolidate.CombinedStar(spark, f"{tmp_path}/all")
    combined.load_raw("main", hand_shop)
    combined.load_raw("old", hand_shop)
    combined.load_archive("old", archive)
    star = combined.publish()

    sales_df = consolidate.sales_by_shop(star)
    assert rows(sales_df.filter("shop = 'old'")) == [("old", "first", None, 1, 1, 2.5)]
    assert rows(
        spark.sql("SELECT count(*) FROM all_fato_vendas WHERE shop = 'main'")
    ) == [(7,)]
    assert (
        len(set(rows(star.dim_produtos, "produto_key")))
        == star.dim_produtos.count()
        == 5
    )
    assert star.dim_calendario.count() == 126
    excluded_products_df = spark.read.parquet(
        f"{tmp_path}/all/audit/left_out_dim_produtos"
    )
    assert sorted_rows(excluded_products_df) == [(None, 1, "old"), (1, 2, "old")]
    rejected_files_df = spark.read.parquet(
        f"{tmp_path}/all/audit/rejected_files_fato_vendas"
    )
    assert rows(rejected_files_df) == [("2", "old")]


def test_resumed_pipeline_skips_completed_stages(spark, landing, tmp_path, monkeypatch):
    def run(backfill=DEFAULT_BACKFILL):
        return chain.run_pipeline(
            read_responses(spark, landing), f"{tmp_path}/work", backfill
        )

    def fail_after_partial_write(spark, folder, warehouse):
        Path(warehouse, "fato_vendas").mkdir(parents=True)
        Path(warehouse, "fato_vendas", "part-0.parquet").write_text("PAR1")
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(chain, "load_star", fail_after_partial_write)
        run()
    monkeypatch.setattr(chain, "refresh_star", stop)

    result = run()

    assert rows(result.run, "bad_price", "faturamento") == [(1, 49.13)]
    assert list(result.reports) == list(shops.HANDCRAFTED_EXPECTED_REPORTS)
    for name in set(result.reports) - {"monthly_revenue", "revenue_moving_avg"}:
        assert rows(result.reports[name]) == shops.HANDCRAFTED_EXPECTED_REPORTS[name]
    with pytest.raises(ValueError, match="other settings"):
        run(Backfill(seed=1))


def test_dedupe_carts_writes_one_row_per_cart(spark, odd_shop, tmp_path):
    dedupe_carts(spark, odd_shop, str(tmp_path))
    expected_ids = sorted(
        {(record["id"],) for record in shops.make_edge_case_tables()["raw_carts"]}
    )
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/carts"), "id") == expected_ids


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """A CLI runner that uses the test SparkSession and returns the exit code and captured output."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run(*args):
        exit_code = cli.main(list(map(str, args)))
        return exit_code, "".join(capsys.readouterr())

    return run


def test_cli_builds_reports_from_download(spark, command, landing, tmp_path):
    csv_dir = tmp_path / "csv"
    tables_dir = tmp_path / "tables"
    reports_dir = tmp_path / "reports"
    assert (
        "49.13"
        in command("refresh", landing, csv_dir, "--end", "2020-02-01", "--months", 1)[1]
    )
    assert command("load", csv_dir, tables_dir)[0] == 0
    assert (
        "2020-01"
        in command("sql", tables_dir, "SELECT max(ano_mes) FROM dim_calendario")[1]
    )
    assert command("reports", tables_dir, "--save", reports_dir)[0] == 0
    assert rows(spark.read.parquet(f"{reports_dir}/monthly_revenue")) == [
        ("2020-01", 49.13)
    ]

    script = tmp_path / "reports.sql"
    script.write_text(
        "-- first\nSELECT ';' AS sign;\nSELECT count(*) n\nFROM fato_vendas;\n-- end"
    )
    assert command("script", tables_dir, script, "--save", reports_dir)[0] == 0
    assert rows(spark.read.parquet(f"{reports_dir}/result_2")) == [(7,)]


def test_read_only_commands_preserve_managed_table(spark, command, hand_shop, tmp_path):
    load.publish_star(Shop(spark, hand_shop).star(), f"{tmp_path}/tables")
    spark.sql("DROP TABLE fato_vendas")
    spark.range(3).write.saveAsTable("fato_vendas")
    (tmp_path / "count.sql").write_text("SELECT count(*) FROM fato_vendas;")

    for name, *extra_args in (
        ["reports"],
        ["sql", "SELECT 1"],
        ["script", tmp_path / "count.sql"],
    ):
        exit_code, output = command(name, tmp_path / "tables", *extra_args)
        assert exit_code == 0 and spark.table("default.fato_vendas").count() == 3
    assert "|7 " in output


def test_cli_lists_and_runs_queries(command, hand_shop, tmp_path):
    assert "top_products" in command("list")[1]
    assert (
        "kitchen" in command("query", "wide_sales", hand_shop, "--output", tmp_path)[1]
    )
    assert (tmp_path / "vendas_completo" / "_SUCCESS").exists()


def test_cli_reports_errors_for_invalid_arguments(command, hand_shop, tmp_path):
    error_cases = {
        ("load", tmp_path / "nowhere", tmp_path): "nowhere",
        ("reports", tmp_path): "dim_produtos not found",
        ("query", "guess", hand_shop): "no query named guess",
        ("query", "top_products", hand_shop, "--output", tmp_path): "--save",
    }
    for args, expected_message in error_cases.items():
        exit_code, output = command(*args)
        assert exit_code == 1 and expected_message in output
