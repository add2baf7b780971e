"""Tests for the opportunity analysis, using datasets small enough to verify by hand."""

import csv
import json
import math

import pytest

from lotwise.jobs.opportunities import find_opportunities
from lotwise.jobs.valuation import comparable_medians, score_listings
from lotwise.sources.outputs import DailyTable
from tests.support import (
    DAY,
    day,
    flat,
    read_day,
    collect_records,
    to_tuples,
    write_tables,
)


def lot(run_date=DAY, place="Usaquén", **bargain_overrides) -> list[dict]:
    """Build five listings with a median of 5.4 million per square metre and one at 4 million."""
    peers = [flat(f"peer-{n}", 5_000_000 + n * 200_000) for n in range(5)]
    bargain = {
        **flat("bargain", 4_000_000, title="Ático para remodelar"),
        **bargain_overrides,
    }
    return [
        {**row, "run_date": run_date, "ubicacion": place} for row in (*peers, bargain)
    ]


def test_finds_only_underpriced_listings_that_pass_all_rules(spark, tmp_path):
    listings = [
        *lot(),
        *lot(day(1), precio=550_000_000),
        *lot(day(2), ascensor="No"),
        *lot(day(3), place="Suba"),
        *lot(day(4))[1:],
        flat("alone", run_date=day(5)),
    ]
    out = tmp_path / "out"
    input_dir = write_tables(tmp_path, listings=listings)
    [opportunity] = collect_records(find_opportunities(spark, input_dir, str(out)))

    assert (opportunity["run_date"], opportunity["link"], opportunity["rank_no"]) == (
        DAY,
        "bargain",
        1,
    )
    assert (opportunity["numero_comparables"], opportunity["confianza"]) == (5, "media")
    assert opportunity["descuento_mercado"] == pytest.approx(1 - 4 / 5.4)
    assert (opportunity["arv_preliminar"], opportunity["margen_bruto_preliminar"]) == (
        378e6,
        98e6,
    )
    # 25 points for the discount, 21.875 for the margin, 15 for the location and 12.5 for unknowns.
    assert opportunity["puntaje"] == 74

    report = read_day(spark, out / "opportunity_reports", DAY)
    assert "1 oportunidad(es)" in report and "descuento estimado: 25.9%" in report
    assert "Señales: para remodelar, remodelar.\n*Criterios:*" in report
    assert "• Ascensor: ❓ pendiente · ❓ piso pendiente" in report
    assert read_day(spark, out / "opportunity_reports", day(1)) == ""
    json_record = read_day(spark, out / "candidates_json", DAY)
    assert (
        "Ático" in json_record and json.loads(json_record)["administracion_m2"] is None
    )
    [csv_row] = csv.DictReader(
        read_day(spark, out / "candidates_csv", DAY).splitlines()
    )
    assert csv_row["mediana_comparables_m2"] == "5400000.0"


def test_rerun_with_stricter_criteria_clears_previous_outputs(spark, tmp_path):
    input_dir = write_tables(tmp_path, listings=lot())
    out = tmp_path / "out"
    options = dict(localities=" , USAQUÉN", missing_parking_points=5)
    assert (
        find_opportunities(spark, input_dir, str(out), **options).first().puntaje == 79
    )
    assert find_opportunities(spark, input_dir, str(out), min_score=75).count() == 0
    assert read_day(spark, out / "opportunity_reports", DAY) == ""
    assert (
        DailyTable(spark, f"{out}/candidates_json", "json").read("link string").count()
        == 0
    )


def test_area_band_is_inclusive_and_asymmetric_and_invalid_values_are_excluded(
    spark, tmp_path
):
    listings = [
        flat("large", 6e6, 100),
        flat("small", 2e6, 70),
        flat("limit", 30e6, 250),
    ]
    listings += [flat("nan", valor_m2=math.nan), flat("endless", area_m2=math.inf)]
    listings += [flat("free", precio=0)]
    input_dir = write_tables(tmp_path, listings=listings)
    assert sorted(
        row[1:2] + row[3:] for row in to_tuples(comparable_medians(spark, input_dir))
    ) == [
        ("large", 1, 2e6, "baja"),
        ("limit", 0, None, None),
        ("small", 0, None, None),
    ]
    scores = {
        row["link"]: row for row in collect_records(score_listings(spark, input_dir))
    }
    assert (scores["small"]["discount_points"], scores["small"]["puntaje"]) == (None, 0)
    assert (scores["large"]["discount_points"], scores["large"]["puntaje"]) == (0, 28)


def test_csv_input_may_omit_optional_columns(spark, tmp_path):
    columns = "valor_m2 link title ubicacion precio area_m2 parqueaderos piso".split()
    path = tmp_path / "export.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(
            lot(parqueaderos="2.0", piso="alto", title='Con "vista",\nal parque')
        )
    [opportunity] = collect_records(find_opportunities(spark, str(path)))
    assert (opportunity["puntaje"], opportunity["title"]) == (
        84,
        'Con "vista",\nal parque',
    )


def test_missing_required_columns_are_reported_in_sorted_order(spark, tmp_path):
    (tmp_path / "listings.csv").write_text("link,precio\na,1\n")
    with pytest.raises(ValueError, match="area_m2, title, valor_m2$"):
        find_opportunities(spark, str(tmp_path))
