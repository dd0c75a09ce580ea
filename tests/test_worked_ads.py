"""Test ad queries on small datasets with hand-calculated expected results."""

import pytest
from pytest import approx

from leadline.ads import queries
from leadline.ads.board import ScoreboardView
from leadline.models.queries import spend_response_fit
from leadline.plans.queries import archived_scoreboard_views
from tests.rows import account, day, deal, spend, values, write_source

ACCOUNTS = [account("1"), account("2", calibrated=False), account("3", tenant="idle")]
# Ad ID -> (account ID, name, campaign, spend, leads, attended visits). Metrics are for 1 July.
ADS = {
    "cheap": ("1", "[10]", "[MSG]", 140, 10, 1),
    "fair": ("1", "[11]", "CADASTRO", 1500, 68, 1),
    "dear": ("1", "[12]", "CADASTRO", 2200, 100, 1),
    "idle": ("2", "[10]", "[MSG]", 2200, 0, 0),
    "edge": ("1", "[13]", None, 700, 51, 1),
}


@pytest.fixture(scope="module")
def board(tmp_path_factory):
    """Write five mature ads. Expected verdicts: scale (cheap), hold (fair, edge), cut (dear, idle)."""
    spend_rows, leads = [], []
    for ad, (account_id, name, campaign, amount, n_leads, n_attended) in ADS.items():
        ad_fields = {
            "account_id": account_id,
            "ad_name": name,
            "ad_campaign_name": campaign,
        }
        daily_spend = {"01-01": 1, "07-01": amount, "07-20": 80}
        spend_rows += [
            spend(ad, date, total, **ad_fields) for date, total in daily_spend.items()
        ]
        leads += [
            deal(source_id=ad, status=5 if n < n_attended else None)
            for n in range(n_leads)
        ]
    source_dir = tmp_path_factory.mktemp("board")
    return write_source(
        source_dir, ad_accounts=ACCOUNTS, ad_spend=spend_rows, deals=leads
    )


def test_verdict_totals_are_computed_before_the_verdict_filter(spark, board):
    by_verdict = [
        ("amarelo", 2, 2200, 119, 2, 0, 1100),
        ("graca", 0, 0, 0, 0, 0, None),
        ("tracking", 0, 0, 0, 0, 0, None),
        ("verde", 1, 140, 10, 1, 0, 140),
        ("vermelho", 2, 4400, 100, 1, 0, 4400),
    ]
    for verdict, overall in (
        (None, (5, 6740, 229, 4, 0, 1685)),
        ("verde", by_verdict[3][1:]),
    ):
        totals = values(
            queries.scoreboard_verdict_totals(
                spark, board, view=ScoreboardView(verdict=verdict)
            )
        )
        assert [row[2:] for row in totals[:6]] == [(0, 0, 0, 0, 0, None)] * 6
        assert [row[1:] for row in totals[6:]] == [("all", *overall), *by_verdict]


def test_creative_verdict_is_recomputed_per_slice(spark, board):
    slices = {
        row[1:3]: row[3:] for row in values(queries.scoreboard_slices(spark, board))
    }
    assert len(slices) == 10
    assert slices["1", "mensagem"] == (1, 1, 0, 140, 10, 1, 0, 140, False)
    assert slices["2", None] == (1, 0, 1, 2200, 0, 0, 0, None, True)
    assert slices[None, "mensagem"] == (1, 0, 1, 2340, 10, 1, 0, 2340, True)
    assert slices[None, None] == (4, 0, 2, 6740, 229, 4, 0, 1685, True)


def test_rankings_handle_nulls_and_ties_consistently_in_both_directions(spark, board):
    rows = queries.scoreboard_rankings(spark, board).collect()

    def get_ranking(key, direction):
        ranked = sorted(rows, key=lambda row: row[f"{direction}_position"])
        return " ".join(row.source_id for row in ranked if row.sort_key == key)

    assert get_ranking("spend", "descending") == "dear idle fair edge cheap"
    assert get_ranking("spend", "ascending") == "cheap edge fair dear idle"
    assert (
        get_ranking("cost_per_attendance", "descending") == "idle dear fair edge cheap"
    )
    assert get_ranking("cost_per_lead", "ascending") == "idle edge cheap dear fair"
    assert get_ranking("sales", "ascending") == "dear idle cheap edge fair"
    assert get_ranking("sales", "descending") == "dear idle cheap edge fair"


def test_cost_per_lead_band_bounds_are_inclusive(spark, board):
    outliers_df = queries.cost_per_lead_band(spark, board)
    assert values(
        outliers_df, "source_id", "side", "cost_per_lead", "peer_cost_per_lead"
    ) == [
        ("edge", "below", 13.7, None),
        ("fair", "above", 22.1, 22),
        ("idle", "no_leads", None, 14),
    ]


def test_cost_percentiles_interpolate_and_thresholds_are_exclusive(spark, board):
    assert values(queries.account_cost_distribution(spark, board)) == [
        ("idle", "3", True, 0, 0, 0, None, None, None),
        ("main", "1", True, 4, 1, 1, 560, 1100, 1675),
        ("main", "2", False, 0, 0, 0, None, None, None),
    ]


def test_archived_views_are_evaluated_as_of_dataset_date(spark, board):
    views_df = archived_scoreboard_views(spark, board)
    assert set(values(views_df, "period", "start_day", "end_day")) == {
        ("matured", day("06-23"), day("07-06")),
        ("this_month", day("07-01"), day("07-14")),
        ("last_14", day("06-30"), day("07-14")),
        ("last_30", day("06-14"), day("07-14")),
        ("last_90", day("04-15"), day("07-14")),
        ("maximum", day("03-06"), day("07-14")),
    }
    as_of_values = set(values(views_df, "dataset_date", "recent_spend", "age_days"))
    assert as_of_values == {(day("07-14"), 0, 194)}
    top_df = views_df.filter("period = 'matured' AND position <= 2")
    assert values(
        top_df, "selected_account", "position", "source_id", "rule", "directional"
    ) == [
        (None, 1, "dear", 5, True),
        (None, 2, "idle", 6, True),
        ("1", 1, "dear", 5, False),
        ("1", 2, "fair", 4, False),
        ("2", 1, "idle", 6, True),
    ]


def test_budget_is_halved_after_one_red_week_and_paused_after_two(spark, source):
    spend_by_ad = {
        "twice": ("07-06", 2000),
        "once": ("07-07", 2000),
        "good": ("07-01", 400),
    }
    rows = [spend(ad, date, 80) for ad in spend_by_ad for date in ("01-01", "07-21")]
    rows += [spend(ad, *entry) for ad, entry in spend_by_ad.items()]
    rows += [spend("refunded", "07-13", 400), spend("refunded", "07-14", -380)]
    tables = source(
        ad_accounts=ACCOUNTS, ad_spend=rows, deals=[deal(source_id="good", status=5)]
    )
    assert values(queries.budget_plan(spark, tables).drop("tenant")) == [
        ("good", "verde", "verde", 1.2, 10, 12),
        ("once", "vermelho", "graca", 0.5, 10, 5),
        ("refunded", "graca", None, 1, 0, 0),
        ("twice", "vermelho", "vermelho", 0, 10, 0),
    ]


def test_verdicts_are_compared_with_next_week_results(spark, source):
    amounts = {
        "01-01": 1,
        "06-16": 400,
        "06-29": 7,
        "06-30": 20,
        "07-06": 10,
        "07-13": 27,
        "07-14": 9,
    }
    rows = [spend("a", date, amount) for date, amount in amounts.items()]
    rows += [spend("b", "01-01", 1), spend("b", "06-16", 2000)]
    leads = [
        deal(1, date, source_id="a", status=5) for date in ("06-16", "06-29", "07-07")
    ]
    tables = source(ad_accounts=ACCOUNTS, ad_spend=rows, deals=leads)
    assert values(queries.verdict_follow_up(spark, tables).drop("tenant")) == [
        (3, "verde", 2, 1, 0, 1, 0, 1, 27, 57, 1, 1, 0, 400, 57),
        (6, "vermelho", 2, 1, 2, 0, 0, 0, 0, 0, 0, 0, 0, None, None),
        (8, "graca", 2, 2, 1, 0, 1, 0, 2400, 7, 1, 1, 0, None, 7),
    ]


def test_ad_dimension_uses_attributes_from_highest_listed_account_id(spark, source):
    rows = [
        spend("a", "01-01", ad_name="zz", ad_campaign_name="zz"),
        spend("a", "03-01", 0, account_id="2", ad_name="b"),
        spend("a", "03-02", 5, account_id="2", ad_name="B", ad_campaign_name="Z"),
        spend("a", "03-02", -9, account_id="2"),
        spend("a", None, account_id="2", ad_campaign_name="É"),
        spend("a", "07-01", account_id="3"),
        spend("", None),
        spend(None),
    ]
    ads_df = queries.ad_dimension(spark, source(ad_accounts=ACCOUNTS, ad_spend=rows))
    assert values(ads_df.drop("tenant")) == [
        ("", "1", "Conta 1", True, None, None, None, None),
        ("a", "2", "Conta 2", False, "b", "É", day("03-02"), day("03-02")),
    ]


def test_funnel_type_is_derived_from_uppercased_campaign_name(spark, source):
    expected = {"DİRECT": "outros", "cadaﬆro": "cadastro", "dırect": "mensagem"}
    rows = [spend(campaign, ad_campaign_name=campaign) for campaign in expected]
    labels_df = queries.ad_labels(spark, source(ad_accounts=ACCOUNTS, ad_spend=rows))
    assert dict(values(labels_df, "source_id", "funnel_type")) == expected


def test_daily_spend_counts_in_every_overlapping_period(spark, source):
    amounts = {"03-12": 1000, "03-13": 100, "07-13": 10, "07-14": 1, "07-21": 0}
    tables = source(
        ad_accounts=ACCOUNTS, ad_spend=[spend("a", *entry) for entry in amounts.items()]
    )
    assert dict(values(queries.ad_period_totals(spark, tables), "period", "spend")) == {
        "today": 0,
        "last_7": 1,
        "matured": 10,
        **dict.fromkeys(["last_14", "last_30", "last_90", "this_month"], 11),
        "maximum": 111,
    }


def test_revenue_is_attributed_to_lead_creation_month(spark, source):
    sold = [
        deal(1, "06-30", source_id="a", sold="07-05", price=p)
        for p in (300, 300, -100, None)
    ]
    tables = source(
        ad_accounts=ACCOUNTS,
        ad_spend=[spend("a", "06-01")],
        deals=[
            *sold,
            deal(2, source_id="a", price=999),
            deal(3, source_id="x", sold="07-05"),
        ],
    )
    assert values(
        queries.campaign_revenue_return(spark, tables).drop("tenant", "account_id")
    ) == [
        (None, day("06-01"), 100, 4, 0, 4, 500, 5, 25),
        (None, day("07-01"), 0, 1, 0, 0, 0, None, None),
    ]


def test_fatigue_baseline_is_first_week_with_cost_per_lead(spark, source):
    rows = [
        ("a", "06-01", 10),
        ("a", "06-08", 20),
        ("b", "06-14", 20),
        ("b", "06-15", 60),
    ]
    tables = source(
        ad_accounts=ACCOUNTS,
        ad_spend=[
            *(spend(*row, ad_name="[10]") for row in rows),
            spend("never", amount=0),
        ],
        deals=[
            deal(1, date, source_id="b")
            for date in ("05-31", "06-09", "06-09", "06-21")
        ],
    )
    assert values(queries.creative_fatigue(spark, tables).drop("tenant")) == [
        ("[10]", 0, 10, 0, 0, None, None, None),
        ("[10]", 1, 40, 2, 0, 20, None, 1),
        ("[10]", 2, 60, 1, 0, 60, None, 3),
    ]


def test_top_ads_require_one_percent_of_attributed_leads(spark, source):
    lead_counts = {"big": 296, "": 3, "small": 1, None: 500}
    rows = [
        deal(1, None, source_id=ad)
        for ad, count in lead_counts.items()
        for _ in range(count)
    ]
    top_df = queries.approx_top_ads(spark, source(deals=rows))
    assert values(top_df) == [("main", "", 300, 3), ("main", "big", 300, 296)]


def test_spend_response_fit_requires_fourteen_days_and_two_distinct_amounts(
    spark, source
):
    days = [f"07-{n:02d}" for n in range(1, 15)]
    amounts = dict(zip(days, [10, 30] * 7, strict=True))
    rows = [spend(ad, *entry) for ad in ("line", "flat") for entry in amounts.items()]
    rows += [spend("fixed", date) for date in days]
    rows += [spend("young", date, amounts[date]) for date in days[1:]]
    leads = [deal(1, date, source_id="line") for date in days + days[1::2]]
    fits_df = spend_response_fit(
        spark, source(ad_accounts=ACCOUNTS, ad_spend=rows, deals=leads)
    )
    assert values(fits_df.drop("tenant")) == [
        ("flat", 14, 20, 0, 0, 0, 0),
        ("line", 14, 20, 1.5, approx(0.05), approx(0.5), approx(1.7)),
    ]
