"""Tests for the CLI and configuration loading."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import write_tables
from tillhouse.cli import main
from tillhouse.plans import JOBS
from tillhouse.settings import DEFAULT_SETTINGS, load_settings


def write_config_file(config_dir, **settings) -> str:
    path = config_dir / "settings.json"
    path.write_text(json.dumps(settings))
    return str(path)


def test_settings_are_typed_and_read_secrets_from_environment(tmp_path, monkeypatch):
    # The URL and token are dummy values.
    monkeypatch.setenv("SHOP_TOKEN", "made-up")
    service = {
        "name": "shop",
        "base_url": "https://shop.example",
        "endpoints": {"items": "/items"},
    }
    settings = load_settings(
        write_config_file(
            tmp_path,
            run_at="2026-02-03T04:05:06",
            calendar={"first": "2020-01-01", "last": "2026-12-31"},
            tax_rate=0.19,
            services=[
                service
                | {
                    "auth": {"kind": "bearer", "secret": "${SHOP_TOKEN}"},
                    "page_limit": 50,
                }
            ],
        )
    )
    assert (settings.run_at, settings.calendar.first) == (
        datetime(2026, 2, 3, 4, 5, 6),
        date(2020, 1, 1),
    )
    assert (settings.tax_rate, settings.discount_rate) == (
        Decimal("0.19"),
        DEFAULT_SETTINGS.discount_rate,
    )
    assert (settings.services[0].auth.secret, settings.services[0].page_limit) == (
        "made-up",
        50,
    )


@pytest.mark.parametrize(
    "settings", [{"tax": 1}, {"search_words": "tin"}, {"expectations": {"rows": 1}}]
)
def test_rejects_invalid_settings(tmp_path, settings):
    with pytest.raises(ValueError):
        load_settings(write_config_file(tmp_path, **settings))


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        JOBS
    )


def test_exit_code_reflects_validation_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        raw_products=[dict(product_id=1, unit_price=9)],
        raw_transactions=[dict(transaction_id=1, created_at="2025-01-01")],
    )
    command = ["run", "verify_expectations", "--data", data_dir]
    assert main(command) == 1
    relaxed_config_path = write_config_file(
        tmp_path, expectations={"row_counts": {"products": 1}}
    )
    assert main([*command, "--config", relaxed_config_path]) == 0
