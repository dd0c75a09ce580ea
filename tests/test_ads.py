from dataclasses import replace
from datetime import timedelta

import pytest

from leadline import Period, Settings, Tables, catalog
from leadline.ads import board, queries, verdicts
from leadline.ads.board import ScoreboardView
from leadline.ads.incremental import AD_DAYS, IncrementalSeriesStore
from leadline.ads.series import AdData
from leadline.functions.ratios import Rounding
from leadline.storage.store import TableStore
from tests.comparison import assert_matches_sql
from tests.rows import account, day, deal, spend, update, values

SETTINGS = Settings()
ACCOUNTS = [account("1"), account("2", calibrated=False)]


def totals(spark, rows):
    """Build window totals from (spend, attended, leads, conversations, age, funnel type) tuples."""
    schema = """source_id STRING, spend BIGINT, attended BIGINT, leads BIGINT,
        conversations BIGINT, age INT, funnel_type STRING"""
    rows_with_ids = [(f"{index:02d}", *row) for index, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, schema).selectExpr(
        "*",
        "1L AS booked",
        "DATE'2026-07-21' AS run_date",
        "date_sub(DATE'2026-07-21', age) AS first_spend_day",
    )


def test_verdict_rule_boundaries_on_weekly_and_interactive_scoreboards(spark):
    # Expected rule on the (weekly, interactive) scoreboards. None means the ad is filtered out.
    cases = {
        (699, 1, 149, 0, 20, "mensagem"): (1, 1),
        (699, 1, 150, 0, 20, "mensagem"): (3, 3),
        (699, 1, 19, 50, 21, "mensagem"): (2, 2),
        (699, 1, 19, 50, 21, "cadastro"): (2, 3),
        (699, 1, 19, 49, 21, "mensagem"): (3, 3),
        (699, 1, 20, 50, 21, "mensagem"): (3, 3),
        (1399, 2, 20, 0, 21, "mensagem"): (4, 4),
        (3001, 2, 20, 0, 21, "mensagem"): (4, 5),
        (1501, 0, 20, 0, 21, "mensagem"): (6, 6),
        (1500, 0, 20, 0, 21, "mensagem"): (7, 7),
        (0, 0, 0, 0, 21, "mensagem"): (8, None),
    }
    ads_df = totals(spark, cases)
    weekly_df = verdicts.with_verdict(
        verdicts.with_metrics(ads_df, Rounding.HALF_EVEN), SETTINGS
    )
    interactive = dict(values(board.scoreboard(ads_df, SETTINGS), "source_id", "rule"))
    actual = [
        (rule, interactive.get(ad))
        for ad, rule in values(weekly_df, "source_id", "rule")
    ]
    assert actual == list(cases.values())


def test_weekly_metrics_round_half_even_and_appear_in_action_text(spark):
    ads_df = totals(spark, [(93, 0, 4, 14, 12, None), (358, 0, 16, 100, 110, None)])
    verdicts_df = verdicts.with_verdict(
        verdicts.with_metrics(ads_df, Rounding.HALF_EVEN), SETTINGS
    )
    assert values(verdicts_df, "booking_pct", "cost_per_lead", "action") == [
        (6.2, 22.4, "COBERTURA 16.0% — corrigir tracking antes de julgar"),
        (25.0, 23.2, "EM APRENDIZADO (12d / 4 leads) — nao julgar"),
    ]


def test_ad_labels_derive_creative_key_and_funnel_type(spark, source):
    cases = [
        ("v5[116][2025][100K].mp4 Cópia", "[116]", "[MSG] escala", "mensagem"),
        ("[2026][07] promo", "[07]", "redirect", "mensagem"),
        (
            "[2026-JULHO] promo.MP4.mp4",
            "[2026-JULHO] promo",
            "[MSG] cadastro",
            "cadastro",
        ),
        ("promo.jpeg CÓPIA 2", "promo", "TYPEBOOT", "cadastro"),
        ("Cópia", "(sem nome)", "MSG escala", "outros"),
        (None, "(sem nome)", None, "outros"),
        ("x" * 39 + " y", "x" * 39 + " ", "whatsapp", "mensagem"),
    ]
    rows = [
        spend(str(i), ad_name=c[0], ad_campaign_name=c[2]) for i, c in enumerate(cases)
    ]
    labels_df = queries.ad_labels(spark, source(ad_spend=rows, ad_accounts=ACCOUNTS))
    assert [row[2:] for row in values(labels_df)] == [case[1::2] for case in cases]


def test_daily_series_rounds_spend_per_day_and_drops_inactive_and_unknown_ads(
    spark, source
):
    tables = source(
        ad_accounts=ACCOUNTS,
        ad_spend=[
            *(
                spend("cents", date, "0.40", chats=5)
                for date in ("07-01", "07-02", "07-03")
            ),
            *[spend("a", "07-01", "0.25")] * 2,
        ],
        deals=[deal(1, "07-05", source_id="a"), deal(2, source_id="unknown")],
    )
    assert values(
        queries.ad_daily_series(spark, tables), "source_id", "day", "spend", "leads"
    ) == [
        ("a", day("07-01"), 1, 0),
        ("a", day("07-05"), 0, 1),
    ]


def test_matured_and_recent_windows_are_contiguous_and_do_not_overlap(spark, source):
    spend_by_age = {22: 1, 21: 10, 8: 100, 7: 1000, -1: 10_000}
    rows = [
        spend("a", SETTINGS.as_of - timedelta(n), amount)
        for n, amount in spend_by_age.items()
    ]
    metrics_df = queries.ad_window_metrics(
        spark, source(ad_spend=rows, ad_accounts=ACCOUNTS)
    )
    assert values(metrics_df, "spend", "recent_spend", "age_days") == [(110, 1000, 22)]


@pytest.fixture
def copies(source):
    """Source data with three ads sharing a creative (one with zero spend) and one unrelated ad."""
    return source(
        ad_accounts=ACCOUNTS,
        ad_spend=[
            spend("a", amount=60, ad_name="[12] a", ad_campaign_name="whats"),
            spend(
                "b",
                amount=60,
                ad_name="[12] b",
                ad_campaign_name="cadastro",
                account_id="2",
            ),
            spend("c", amount=0, ad_name="[12] c"),
            spend("d", "06-01", 2000, ad_name="[13]"),
        ],
        deals=[deal(source_id="c")] * 5,
    )


def test_filters_zero_spend_ads_before_aggregation_and_min_spend_after(spark, copies):
    creatives_df = queries.creative_scoreboard(spark, copies)
    assert values(
        creatives_df, "creative_key", "funnel_type", "instances", "spend", "leads"
    ) == [("[12]", "misto", 2, 120, 0)]


SUMMER = Period(day("06-01"), day("07-21"))


@pytest.mark.parametrize(
    ("view", "expected"),
    [
        (ScoreboardView(), []),
        (ScoreboardView(SUMMER, min_spend=0), ["d", "a", "b"]),
        (
            ScoreboardView(SUMMER, min_spend=0, account_id="1", descending=False),
            ["a", "d"],
        ),
        (ScoreboardView(min_spend=0, funnel_type="cadastro"), ["b"]),
        (ScoreboardView(SUMMER, min_spend=0, verdict="vermelho"), ["d"]),
        (
            ScoreboardView(SUMMER, by_creative=True, sort_key="cost_per_attendance"),
            ["[13]", "[12]"],
        ),
    ],
)
def test_scoreboard_view_filters_groups_and_sorts(spark, copies, view, expected):
    ads_df = board.ad_totals(AdData.open(spark, copies, SETTINGS), view.period)
    ranked_df = board.with_sort_position(board.scoreboard(ads_df, SETTINGS, view), view)
    assert values(ranked_df, "position", view.row_id) == list(
        enumerate(expected, start=1)
    )


def test_gap_resets_consecutive_red_week_count(spark, source):
    rows = [
        spend("a", "01-01", 1),
        spend("a", "03-01", 2000),
        spend("a", "05-03", 2000),
    ]
    streaks_df = queries.two_red_weeks_pause(
        spark, source(ad_spend=rows, ad_accounts=ACCOUNTS)
    )
    assert values(
        streaks_df, "run_date", "red_weeks", "previous_verdict", "decision"
    ) == [
        (day("03-09"), 1, "graca", "cut"),
        (day("03-16"), 2, "vermelho", "pause"),
        (day("05-11"), 1, "graca", "cut"),
        (day("05-18"), 2, "vermelho", "pause"),
    ]


def test_backfill_adds_missing_dates_and_recomputes_only_requested_dates(
    spark, source, output
):
    def backfill_spend(amount, as_of, redo=()):
        tables = source(ad_spend=[spend("a", "01-04", amount)], ad_accounts=ACCOUNTS)
        history_df = queries.scoreboard_backfill(
            spark, tables, Settings(day(as_of)), output, redo
        )
        return values(history_df, "day(run_date)", "spend + recent_spend")

    assert backfill_spend(400, "01-12") == [(5, 400), (12, 400)]
    assert backfill_spend(500, "01-19") == [(5, 400), (12, 400), (19, 500)]
    assert backfill_spend(60, "01-19", redo=[day("01-05"), day("01-12")]) == [
        (5, 60),
        (19, 500),
    ]
    assert backfill_spend(900, "01-19") == [(5, 60), (19, 500)]


def test_incremental_load_expires_days_reassigns_deals_and_reactivates_ads(
    spark, source, output
):
    tables = Tables.open(
        spark,
        source(
            ad_accounts=ACCOUNTS,
            ad_spend=[
                spend("old", "03-10"),
                spend("dormant", "06-01", 0, chats=2),
                spend("left", None),
            ],
            deals=[deal(1, "06-02", source_id="left")],
            deal_updates=[update(1, deal(1, "07-20", source_id="dormant"))],
        ),
    )
    store = IncrementalSeriesStore(spark, output)
    last_week = replace(SETTINGS, as_of=day("07-14"))
    store.advance(AdData(tables, last_week))
    assert values(store.read(), "source_id") == ["left", "old"]
    for _ in range(2):
        store.advance(AdData(tables, SETTINGS), with_updates=True)
        assert values(store.read(), "source_id", "day", "conversations", "leads") == [
            ("dormant", day("06-01"), 2, 0),
            ("dormant", day("07-20"), 0, 1),
        ]
    with pytest.raises(ValueError, match="cannot go back"):
        store.advance(AdData(tables, last_week))
    assert TableStore(spark, output).notes["as_of"] == "2026-07-21"


def test_incremental_load_merges_late_rows_and_rewrites_only_changed_days(
    spark, source, output
):
    def make_source(ad_spend, deals):
        base_spend = [spend("a", "06-02"), spend("a", "07-01")]
        deals = [deal(1, "05-01", source_id="new"), *deals]
        return source(ad_accounts=ACCOUNTS, ad_spend=base_spend + ad_spend, deals=deals)

    store = IncrementalSeriesStore(spark, output)
    store.advance(
        AdData.open(
            spark, make_source([spend("gone", "06-01")], []), Settings(day("07-14"))
        )
    )
    initial_files = set(TableStore(spark, output).read(AD_DAYS).inputFiles())
    late_credit = spend("a", "07-01", -40)
    late_lead = deal(2, "07-10", source_id="a")
    updated_source = make_source([late_credit, spend("new", "07-20")], [late_lead])
    changed_days = store.advance(AdData.open(spark, updated_source, SETTINGS))
    assert changed_days == [day("06-01"), day("07-01"), day("07-10"), day("07-20")]
    assert values(store.read(), "source_id", "day", "spend", "leads") == [
        ("a", day("06-02"), 100, 0),
        ("a", day("07-01"), 60, 0),
        ("a", day("07-10"), 0, 1),
        ("new", day("05-01"), 0, 1),
        ("new", day("07-20"), 100, 0),
    ]
    assert values(store.read()) == values(
        queries.ad_daily_series(spark, updated_source)
    )
    assert (
        len(initial_files & set(TableStore(spark, output).read(AD_DAYS).inputFiles()))
        == 2
    )
    assert store.advance(AdData.open(spark, updated_source, SETTINGS)) == []


def test_creative_families_link_renamed_ads_across_partitions(uncoalesced, source):
    names = [f"[{i * 37 % 41 + 10}]" for i in range(40)]
    renames = [
        spend(f"ad{i:02d}", ad_name=name)
        for i in range(39)
        for name in names[i : i + 2]
    ]
    tables = source(
        ad_spend=[*renames, spend("x", ad_name="Cópia"), spend("y", ad_name=None)]
    )
    families_df = queries.creative_families(uncoalesced, tables)
    assert set(values(families_df, "family_id", "family_ads")) == {
        ("ad00", 39),
        ("x", 1),
        ("y", 1),
    }
    assert_matches_sql(families_df, catalog.definition("creative_families"), tables)


def test_cost_per_attendance_interval_bounds_and_evidence(spark, source):
    ads = {"one": (1000, 1), "many": (1000, 60), "none": (5000, 0)}
    tables = source(
        ad_accounts=ACCOUNTS,
        ad_spend=[spend(ad, amount=amount) for ad, (amount, _) in ads.items()],
        deals=[
            deal(source_id=ad, status=5) for ad, (_, n) in ads.items() for _ in range(n)
        ],
    )
    intervals_df = queries.cost_per_attendance_interval(spark, tables)
    assert values(intervals_df, "source_id", "cost_low", "cost_high", "evidence") == [
        ("many", pytest.approx(13.44, 1e-3), pytest.approx(20.90, 1e-3), "scale"),
        ("none", pytest.approx(1669.0, 1e-3), None, "cut"),
        ("one", pytest.approx(210.8, 1e-3), pytest.approx(19496, 1e-3), "unclear"),
    ]
