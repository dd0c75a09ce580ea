"""Test models against held-out outcomes and fitted estimates against brute-force references."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression

from leadline import Settings, Tables
from leadline.ads.series import AdData
from leadline.models import classifier, queries, recovery, sdr_skill
from leadline.models.classifier import Classifier
from leadline.settings import AdRules
from leadline.sources.schemas import DEALS
from leadline.team.monthly import sdr_leads
from tests.comparison import assert_same_rows
from tests.rows import account, deal, spend, values, visit

SETTINGS = Settings()
ACCOUNTS = [
    account("1"),
    account("2", calibrated=False),
    account("3", calibrated=False),
]


def assert_prediction_quality(labels, probabilities, min_auc):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = probabilities.rank()[labels].sum() - positives * (positives + 1) / 2
    assert u_statistic / (positives * negatives) >= min_auc
    assert 0.8 <= probabilities.mean() / labels.mean() <= 1.2


def test_lead_attendance_model_quality_on_holdout_month(spark, sample):
    holdout = (
        queries.lead_attendance_model(spark, sample).where("month(day) = 6").toPandas()
    )
    assert_prediction_quality(holdout.attended, holdout.probability, min_auc=0.62)


def test_lead_attendance_model_has_no_label_leakage(spark, source):
    history = [
        deal(n, "05-01", status=5 if n % 3 else 6, source_id=str(n % 2))
        for n in range(30)
    ]

    def predict(**outcome):
        holdout = [
            deal(100, "06-02", source_id="1", **outcome),
            deal(101, "06-02", tenant="unseen"),
        ]
        scored_df = queries.lead_attendance_model(
            spark, source(deals=history + holdout)
        )
        return values(scored_df, "probability")

    baseline = predict()
    assert all(0 < probability < 1 for probability in baseline)
    assert predict(status=5, booked="06-03", sold="06-04", price=9) == pytest.approx(
        baseline
    )


def test_no_show_model_quality_on_holdout_visits(spark, sample):
    labeled = (
        queries.no_show_model(spark, sample).where("no_show IS NOT NULL").toPandas()
    )
    assert_prediction_quality(labeled.no_show, labeled.probability, min_auc=0.58)


def test_closing_product_model_accuracy_on_holdout_deals(spark, sample):
    labeled_df = queries.closing_product_model(spark, sample).where(
        "known_product IS NOT NULL"
    )
    is_correct = values(labeled_df, "known_product = predicted_product")
    assert sum(is_correct) / len(is_correct) >= 0.6


def test_classifiers_predict_without_training_data(spark, source):
    tables = source(
        deals=[deal(sold="07-02", price=-5)], appointments=[visit(service=None)] * 2
    )
    assert values(queries.no_show_model(spark, tables), "probability") == pytest.approx(
        [0.5, 0.5]
    )
    [product] = values(
        queries.closing_product_model(spark, tables), "predicted_product"
    )
    assert product in SETTINGS.funnel.product_names


def test_forecast_beats_naive_previous_week_baseline(spark, sample):
    week = queries.lead_volume_forecast(spark, sample).toPandas()
    assert (week.forecast_leads >= 0).all()
    errors = (
        week[["forecast_leads", "naive_leads"]]
        .sub(week.actual_leads, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_leads < errors.naive_leads


def test_forecast_ignores_data_from_forecast_week(spark, source):
    past = [deal(n, f"07-{n:02d}") for n in range(1, 15)] + [
        deal(created="01-01", tenant="quiet")
    ]
    future = [deal(created="07-15")] * 50 + [deal(created="07-16", tenant="new")]
    before, after = (
        values(
            queries.lead_volume_forecast(spark, source(deals=rows)),
            "tenant",
            "forecast_leads",
        )
        for rows in (past, past + future)
    )
    assert before == after
    assert [tenant for tenant, _ in after] == ["main"] * 7 + ["quiet"] * 7
    assert sum(leads for _, leads in after[:7]) == pytest.approx(7)
    assert sum(leads for _, leads in after[7:]) == pytest.approx(0)


def test_old_leads_affect_weekday_seasonality(spark, source):
    def forecast(deals):
        forecast_df = queries.lead_volume_forecast(spark, source(deals=deals))
        return [leads for _, leads in values(forecast_df, "day", "forecast_leads")]

    recent = [deal(n, f"07-{n:02d}") for n in range(1, 15)]
    assert forecast(recent) == pytest.approx([1] * 7)
    wednesday, *other_days = forecast(recent + [deal(created="03-04")] * 5)
    assert wednesday > 1.1 > 1 > max(other_days)


def test_training_raises_on_non_convergence(spark, output):
    train_df = spark.range(500).selectExpr(
        "id % 50 AS kind", "id % 50 < id % 37 AS outcome"
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        Classifier({"kind": "kind"}, max_iterations=2).train(
            train_df, "outcome", output
        )


def test_feature_space_grows_with_cardinality(spark, output):
    Classifier({"id": "id"}, tolerance=0.5).train(
        spark.range(150_000), "id % 2", output
    )
    assert PipelineModel.load(output).stages[0].getNumFeatures() > 1 << 20


def test_prior_strength_maximises_likelihood(spark, sample):
    ads = queries.ad_attendance_estimate(spark, sample).collect()

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(strength):
        priors = (
            (strength * ad.prior_rate, strength * (1 - ad.prior_rate)) for ad in ads
        )
        return sum(
            log_beta(a + ad.attended, b + ad.leads - ad.attended) - log_beta(a, b)
            for ad, (a, b) in zip(ads, priors, strict=True)
        )

    [strength] = {ad.strength for ad in ads}
    assert log_likelihood(strength) >= max(map(log_likelihood, range(1, 1001))) - 0.01
    for ad in ads:
        low, high = sorted([ad.prior_rate, ad.attended / ad.leads])
        assert low - 1e-12 <= ad.estimated_rate <= high + 1e-12


def reference_tenant_fit(leads, sweeps):
    """Run the alternating fit in plain Python over one (name, source, booked) tuple per lead."""
    tenant_rate = (sum(booked for _, _, booked in leads) + 1) / (len(leads) + 2)
    name_booked = Counter(name for name, _, booked in leads if booked)
    source_booked = Counter(source for _, source, booked in leads if booked)
    factors = defaultdict(lambda: 1.0)
    for _ in range(sweeps):
        exposure, expected = Counter(), Counter()
        for name, source, _ in leads:
            exposure[source] += factors[name]
        for name, source, _ in leads:
            expected[name] += (source_booked[source] + 10 * tenant_rate) / (
                10 + exposure[source]
            )
        factors = {
            name: (name_booked[name] + 5) / (expected[name] + 5) for name in expected
        }
    counts = Counter(name for name, _, _ in leads)
    return [
        (name, counts[name], name_booked[name], expected[name], factors[name])
        for name in counts
    ]


def reference_fit(deals_df, sweeps):
    by_tenant = defaultdict(list)
    for lead in sdr_leads(deals_df, SETTINGS).collect():
        by_tenant[lead.tenant].append((lead.name.strip(), lead.source_id, lead.booked))
    return [
        (t, *row)
        for t, leads in by_tenant.items()
        for row in reference_tenant_fit(leads, sweeps)
    ]


def test_adjusted_booking_matches_reference_fit(spark, sample):
    expected = reference_fit(Tables.open(spark, sample).deals, sweeps=20)
    assert_same_rows(queries.sdr_adjusted_booking(spark, sample).collect(), expected)


def test_splitting_hot_names_and_sources_preserves_fit(spark, awkward):
    deals_df = Tables.open(spark, awkward).deals
    actual_df = sdr_skill.fit_booking_factors(
        deals_df, SETTINGS, sweeps=3, cells_per_task=3
    )
    assert_same_rows(actual_df.collect(), reference_fit(deals_df, sweeps=3))


def test_budget_reallocation_maximises_visits(spark, sample):
    by_account = defaultdict(list)
    for ad in queries.budget_reallocation(spark, sample).collect():
        by_account[ad.account_id].append(ad)
        assert 0.5 - 1e-9 <= ad.planned_daily / ad.current_daily <= 2 + 1e-9
    for ads in by_account.values():
        assert sum(ad.planned_daily - ad.current_daily for ad in ads) == pytest.approx(
            0, abs=1e-6
        )
        assert sum(ad.planned_visits - ad.current_visits for ad in ads) >= -1e-9
        marginal = {ad: ad.planned_visits / ad.planned_daily for ad in ads}
        gains_below_upper = [
            gain for ad, gain in marginal.items() if ad.held_at != "upper"
        ]
        gains_above_lower = [
            gain for ad, gain in marginal.items() if ad.held_at != "lower"
        ]
        assert max(gains_below_upper) <= (1 + 1e-9) * min(gains_above_lower)
        for ad in ads:
            expected = {
                "lower": ad.lowest_daily,
                "upper": ad.highest_daily,
                None: ad.planned_daily,
            }
            assert ad.planned_daily == pytest.approx(expected[ad.held_at])
    assert any(
        ad.planned_daily > 1.1 * ad.current_daily
        for ads in by_account.values()
        for ad in ads
    )


def test_budget_reallocation_fits_elasticity_and_respects_custom_limits(spark, source):
    # Quadrupling an ad's spend doubles its leads, so the elasticity is 0.5.
    days = [("a", "07-01", 100, 2), ("a", "07-02", 400, 4), ("b", "07-01", 10, 30)]
    days += [("b", "07-02", 40, 60), ("a", "07-20", 80, 0), ("b", "07-20", 160, 0)]
    tables = source(
        ad_accounts=ACCOUNTS,
        ad_spend=[spend(*row[:3]) for row in days],
        deals=[
            deal(1, day, source_id=ad, status=5)
            for ad, day, _, n in days
            for _ in range(n)
        ],
    )
    plan = queries.budget_reallocation(
        spark, tables, Settings(ads=AdRules(budget_limits=(0.2, 3)))
    )
    assert values(plan, "source_id", "elasticity", "planned_daily", "held_at") == [
        ("a", pytest.approx(0.5), pytest.approx(2), "lower"),
        ("b", pytest.approx(0.5), pytest.approx(28), None),
    ]


def test_thresholds_scale_with_account_revenue_per_visit(spark, source):
    cheap_ads = [f"cheap{n}" for n in range(5)]
    tables = source(
        ad_accounts=[*ACCOUNTS, account("4", calibrated=False, tenant="no facts")],
        ad_spend=[
            spend("tuned"),
            *(spend(ad, amount=600, account_id="2") for ad in cheap_ads),
        ],
        deals=[deal(source_id="tuned", status=5, sold="07-02", price=1000)] * 10
        + [deal(source_id=ad, status=5, sold="07-02", price=3000) for ad in cheap_ads]
        * 6,
    )
    thresholds_df = queries.account_threshold_calibration(spark, tables)
    assert values(
        thresholds_df, "account_id", "benchmark_basis", "scale_below", "cut_above"
    ) == [
        ("2", "calibrated_accounts", 100, 3000),
        ("3", "calibrated_accounts", 700, 1500),
        ("4", "standard", 700, 1500),
    ]


def test_lead_recovery_beats_daily_top_spender_baseline(spark, sample):
    tables = Tables.open(spark, sample)
    mask_condition = "deal_id % 4 = 0"
    masked_df = tables.deals.where("source_id IS NOT NULL").selectExpr(
        "* EXCEPT (source_id, click_id)",
        f"if({mask_condition}, NULL, source_id) AS source_id",
        "string(NULL) AS click_id",
    )
    data = AdData(
        Tables(lambda schema: masked_df if schema is DEALS else tables[schema]),
        SETTINGS,
    )
    true_ads = {
        (row.tenant, row.deal_id): row.source_id for row in tables.deals.collect()
    }
    recovered_df = recovery.recover_leads(data, SETTINGS.retained_period)
    assigned = recovered_df.where("source_id IS NOT NULL").collect()
    by_spend = values(data.series(), "spend", "tenant", "day", "source_id")
    top_ads = {(tenant, day): ad for _, tenant, day, ad in by_spend}
    hits = sum(lead.source_id == true_ads[lead[:2]] for lead in assigned)
    baseline_hits = sum(
        top_ads[lead.tenant, lead.created_at.date()] == true_ads[lead[:2]]
        for lead in assigned
    )
    assert len(assigned) > 500
    assert hits > 1.1 * baseline_hits


def test_recovered_leads_are_attributed_to_ad_with_lead_shortfall(spark, source):
    paid_origin = {"deal_origin_name": "Whatsapp Tráfego Pago"}
    tables = source(
        ad_accounts=ACCOUNTS,
        ad_spend=[
            spend(ad, day) for ad in ("broken", "fine") for day in ("07-01", "07-02")
        ],
        deals=[
            *[deal(created="07-01", source_id="broken", **paid_origin)] * 20,
            *[
                deal(created=day, source_id="fine", **paid_origin)
                for day in ("07-01", "07-02")
            ]
            * 10,
            *[deal(created="07-02", **paid_origin)] * 28,
            deal(created="07-02", deal_origin_name=" WHATSAPP  trafego pago"),
            deal(created="07-02", deal_origin_name="Whatsapp Tra\u0301fego\u00a0Pago"),
            *(deal(created=day, **paid_origin) for day in ("07-03", "01-01", None)),
            deal(created="07-02", deal_origin_name="Indicação"),
        ],
    )
    assigned = values(
        queries.untracked_lead_recovery(spark, tables), "source_id", "probability"
    )
    assert (
        assigned == [(None, None)] * 3 + [("broken", pytest.approx(2 / 3, 0.01))] * 30
    )
    costs_df = queries.recovered_ad_costs(spark, tables)
    assert values(
        costs_df, "source_id", "cost_per_lead", "corrected_cost_per_lead"
    ) == [
        ("broken", 10, pytest.approx(5, 0.01)),
        ("fine", 10, pytest.approx(200 / 30, 0.01)),
    ]
    assert sum(values(costs_df, "recovered_leads")) == pytest.approx(30)


def test_high_cardinality_weight_table_fit_matches_mllib_fit(
    spark, output, monkeypatch
):
    train_df = spark.range(30_000, numPartitions=3).selectExpr(
        "id",
        "if(id % 7 = 0, NULL, id % 9000) AS ad",
        "id % 5 AS origin",
        "pmod(hash(id), 20) < 1 + id % 5 + 3 * (id % 3) AS attended",
    )
    test_df = train_df.where("id % 50 = 1").selectExpr(
        "id", "ad + 3000 AS ad", "origin"
    )
    model = Classifier({"origin": "origin", "ad": "ad"}, tolerance=1e-7)

    def train_and_score(model_path):
        model.train(train_df, "attended", model_path)
        return [
            prob
            for _, prob in values(model.score(test_df, model_path), "id", "chances[1]")
        ]

    with monkeypatch.context() as patched:
        patched.setattr(
            LogisticRegression, "fit", lambda *_: pytest.fail("collects gradients")
        )
        table_probabilities = train_and_score(f"{output}/table")
    monkeypatch.setattr(classifier, "_MAX_DRIVER_BUCKETS", math.inf)
    assert table_probabilities == pytest.approx(
        train_and_score(f"{output}/vector"), abs=5e-4
    )
