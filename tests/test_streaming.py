"""Streaming job tests. Each `deliver` call restarts the job on the same output directory."""

import re
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadline import Settings, Tables
from leadline.funnel.daily import daily_funnel
from leadline.settings import DEFAULTS, StorageLayout
from leadline.sources.changes import apply_updates
from leadline.sources.schemas import DEALS, SOURCE_TABLES
from leadline.storage.store import TableStore
from leadline.streaming import corrections, jobs, queries
from leadline.team import monthly
from tests.rows import (
    account,
    day,
    deal,
    order,
    spend,
    update,
    values,
    visit,
    write_table,
)

KEYED_JOBS = [
    jobs.DealLanding,
    jobs.VisitConversions,
    corrections.DailyFunnel,
    corrections.SellerMonthly,
    corrections.SdrCohorts,
]


@pytest.fixture
def deliver(spark, tmp_path, source):
    """Return a helper that writes one input file per table, runs a job and returns its result."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    input_dir, file_ids = tmp_path / "inbox", count()

    def run(job, static_rows=None, settings=DEFAULTS, read=True, **new_rows):
        for table in SOURCE_TABLES:
            Path(input_dir, table.name).mkdir(parents=True, exist_ok=True)
            if table.name in new_rows:
                path = input_dir / table.name / f"{next(file_ids)}.parquet"
                write_table(path, table, new_rows[table.name])
        tables = Tables.open(session, source(**(static_rows or {})))
        job_instance = job(
            session, str(input_dir), str(tmp_path / "job"), settings, tables
        )
        job_instance.catch_up()
        return job_instance.read() if read else None

    return run


def test_drops_exact_duplicates_across_batches_but_keeps_near_duplicates(deliver):
    deliver(jobs.DealLanding, deals=[deal(1), deal(1), deal(2, None)])
    near_duplicates = [deal(1, "07-01 00:00:00.000001"), deal(1, click_id="")]
    landed_df = deliver(
        jobs.DealLanding, deals=[deal(2, None), deal(1), *near_duplicates]
    )
    assert values(landed_df, "deal_id") == [1, 1, 1, 2]


def test_conversion_is_emitted_once_both_join_sides_arrive(deliver):
    job = jobs.VisitConversions
    fields = {"employee_name": "Eva"}
    first = deliver(
        job, appointments=[visit(order_id=1, **fields)], sales_orders=[order(2)]
    )
    assert values(first) == []
    second = deliver(
        job, appointments=[visit(order_id=2, **fields)], sales_orders=[order(1)] * 2
    )
    assert values(second, "order_id") == [1, 1, 2]


def test_spend_is_rounded_on_its_running_total(deliver):
    static_rows = {"ad_accounts": [account()]}
    for exact, rounded in ((0.4, 0), (0.8, 1)):
        rows = [spend(amount="0.40"), spend(account_id="unlisted")]
        daily_df = deliver(jobs.AdSpendDaily, static_rows, ad_spend=rows)
        assert values(daily_df, "double(exact_spend)", "spend") == [(exact, rounded)]


def test_duplicate_order_adds_revenue_but_no_sale(deliver):
    deliver(corrections.SellerMonthly, sales_orders=[order(1)])
    second_batch = [order(1), order(2, customer_id=None)]
    monthly_df = deliver(corrections.SellerMonthly, sales_orders=second_batch)
    assert values(monthly_df, "sales", "revenue", "customers") == [(2, 300, 1)]


def test_future_orders_are_deferred_and_counted_from_their_earliest_date(deliver):
    job = corrections.SellerMonthly
    columns = ["sales", "revenue", "customers"]
    assert (
        values(deliver(job, sales_orders=[order(1, "07-22"), order(2, "07-23")])) == []
    )
    assert values(deliver(job, sales_orders=[order(2, "07-21")]), *columns) == [
        (1, 100, 1)
    ]
    assert values(deliver(job, settings=Settings(day("07-23"))), *columns) == [
        (2, 300, 2)
    ]
    with pytest.raises(ValueError, match="first of a month"):
        deliver(job, settings=Settings(day("07-23"), history_start=day("07-22")))


def test_funnel_window_advances_with_run_date_and_rejects_earlier_dates(deliver):
    job = corrections.DailyFunnel
    tomorrow = Settings(day("07-22"))
    closed_deals = [
        deal(1, booked="04-22", sold=date, price=10) for date in ("04-22", "07-22")
    ]
    today_df = deliver(job, appointments=[visit(1, "04-22")], deals=closed_deals)
    assert values(today_df, "day", "product") == [(day("04-22"), "Lentes")]
    assert values(deliver(job, settings=tomorrow), "day", "product") == [
        (day("07-22"), "Lentes")
    ]
    updated_df = deliver(job, settings=tomorrow, appointments=[visit(1, "04-22")])
    assert values(updated_df, "day", "closed", "revenue") == [(day("07-22"), 1, 20)]
    with pytest.raises(ValueError, match="no longer holds the days before 2026-04-23"):
        deliver(job)


def test_streams_resumed_daily_match_batch_queries(spark, awkward):
    stream_df = queries.stream_day_rollover(spark, awkward)
    settings = Settings(day("07-23"))
    tables = Tables.open(spark, awkward)
    batch_reports = {
        "funnel": daily_funnel(tables.appointments, tables.deals, settings),
        "seller": monthly.seller_monthly(tables.sales_orders, settings),
        "sdr": monthly.sdr_monthly(
            apply_updates(tables.deals, tables.deal_updates), settings
        ),
    }
    renames = {"day": "period", "month": "period", "product": "label", "name": "label"}
    for report, batch_df in batch_reports.items():
        expected = batch_df.withColumnsRenamed(renames)
        assert values(
            stream_df.filter(f"report = '{report}'"), *expected.columns
        ) == values(expected)


@pytest.mark.parametrize("job", KEYED_JOBS)
def test_single_key_batch_reads_under_ten_percent_by_default(deliver, shares_read, job):
    def build_rows(keys):
        specs = [
            (n, {"tenant": tenant, "employee_name": f"Eva {n}"}) for tenant, n in keys
        ]
        deals = [
            deal(n, days[n % 50], booked="07-01", sold="07-02", **attrs)
            for n, attrs in specs
        ]
        return {
            "deals": deals,
            "deal_updates": [update(-len(keys), row) for row in deals],
            "appointments": [visit(n, order_id=n, **attrs) for n, attrs in specs],
            "sales_orders": [
                order(n, days[n % 50], 9, f"Ana {n}", tenant=t) for t, n in keys
            ],
        }

    days = [
        f"{month:02d}-{day_num:02d}" for month in (5, 6) for day_num in range(1, 26)
    ]
    deliver(job, read=False, **build_rows(list(product("abcde", range(4000)))))
    deliver(job, read=False, **build_rows([("c", 2042)]))
    shares_read.pop(
        "daily_funnel", None
    )  # Exclude this table because it has only ten rows.
    assert shares_read and all(
        0 < share < 0.1 for share in shares_read.values()
    ), shares_read


@pytest.mark.parametrize("job", KEYED_JOBS)
def test_single_key_batch_reads_only_matching_bucket(deliver, files_read, job):
    def build_rows(ids):
        deals = [
            deal(n, booked="07-01", sold="07-02", employee_name="Ana") for n in ids
        ]
        return {
            "deals": deals,
            "deal_updates": [update(len(ids), row) for row in deals],
            "appointments": [visit(n, order_id=n, employee_name="Eva") for n in ids],
            "sales_orders": [order(n) for n in ids],
        }

    settings = Settings(layout=StorageLayout(ids_per_range=10))
    deliver(job, settings=settings, **build_rows(range(100)))
    files_read.clear()
    deliver(job, settings=settings, read=False, **build_rows([42]))
    assert {Path(file).parent.name for file in files_read} == {"_bucket=4"}


def test_file_with_missing_column_fails_the_batch(spark, deliver, source, tmp_path):
    deliver(jobs.CoverageDaily, deals=[deal(source_id="a")])
    invalid_df = Tables.open(spark, source(deals=[deal()])).deals.drop("source_id")
    invalid_df.write.parquet(str(tmp_path / "inbox" / "deals" / "narrow files"))
    with pytest.raises(StreamingQueryException, match="source_id is missing"):
        deliver(jobs.CoverageDaily, deals=[deal()])
    stored_df = jobs.CoverageDaily(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job")
    ).read()
    assert values(stored_df, "leads", "tracked") == [(1, 1)]


@pytest.mark.parametrize(
    ("kind", "options", "found"),
    [
        (pa.timestamp("us", "UTC"), {}, "timestamp"),
        (pa.timestamp("us"), {"use_deprecated_int96_timestamps": True}, "timestamp"),
        (pa.string(), {}, "string"),
    ],
)
def test_type_mismatch_reports_file_even_if_column_and_rows_are_unused(
    deliver, tmp_path, kind, options, found
):
    bad_path = tmp_path / "inbox" / "deals" / "100% faulty.parquet"
    write_table(bad_path, DEALS, [deal(tenant="not ours")])
    table = pq.read_table(bad_path).drop_columns("converted_at")
    pq.write_table(
        table.append_column("converted_at", pa.nulls(1, kind)), bad_path, **options
    )
    error_pattern = f"100% faulty.parquet: .*converted_at is {found},"
    with pytest.raises(StreamingQueryException, match=error_pattern):
        deliver(
            jobs.CoverageAlerts, settings=Settings(tenants=("main",)), deals=[deal()]
        )


def test_schema_validation_does_not_run_a_spark_job_per_file(spark, tmp_path):
    def count_spark_jobs(n_files):
        input_dir = tmp_path / f"inbox-{n_files}"
        for file_id in range(n_files):
            write_table(
                input_dir / "deals" / f"{file_id}.parquet", DEALS, [deal(file_id)]
            )
        job = jobs.CoverageDaily(
            spark, str(input_dir), str(tmp_path / f"job-{n_files}")
        )
        query = job.start()
        query.awaitTermination()
        assert values(job.read(), "leads") == [n_files]
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
        )

    assert 0 < count_spark_jobs(40) == count_spark_jobs(80)
    bad_path = tmp_path / "inbox-50" / "deals" / "narrow.parquet"
    write_table(bad_path, DEALS, [deal()])
    pq.write_table(pq.read_table(bad_path).drop_columns("click_id"), bad_path)
    with pytest.raises(
        StreamingQueryException, match="narrow.parquet: click_id is missing"
    ):
        count_spark_jobs(50)


def test_late_arriving_leads_retract_an_alert(deliver):
    alerts = deliver(
        jobs.CoverageAlerts, deals=[deal(1, "07-01", click_id="c"), deal(2, "07-09")]
    )
    assert values(alerts, "run_date") == [day("07-09")]
    assert (
        values(deliver(jobs.CoverageAlerts, deals=[deal(3, "07-09", click_id="c")] * 9))
        == []
    )


def test_late_arriving_visit_reattributes_closed_deal_to_its_product(deliver):
    job = corrections.DailyFunnel
    closed_deal = deal(1, booked="01-05", sold="07-03", price=10)
    columns = ["day", "product", "closed", "revenue"]
    assert values(deliver(job, deals=[closed_deal]), *columns) == [
        (day("07-03"), "Outros", 1, 10)
    ]
    reattributed_df = deliver(job, appointments=[visit(1, "01-05")])
    assert values(reattributed_df, *columns) == [(day("07-03"), "Lentes", 1, 10)]
    assert values(deliver(job, deals=[closed_deal]), *columns) == [
        (day("07-03"), "Lentes", 1, 20)
    ]


def test_updates_reassign_leads_between_sdrs_and_stale_updates_are_ignored(deliver):
    def lead(deal_id, sdr):
        return deal(deal_id, employee_name=sdr)

    job = corrections.SdrCohorts
    seed = {"deals": [lead(1, "Ana"), lead(1, "Bia"), lead(2, "Bia")]}
    assert values(deliver(job, seed), "name", "leads") == [("Ana", 1), ("Bia", 2)]
    newer = [update(5, lead(1, "Caio")), update(6, lead(2, "Bia"), deleted=True)]
    assert values(deliver(job, seed, deal_updates=newer), "name", "leads") == [
        ("Caio", 1)
    ]
    stale = [update(3, lead(2, "Davi")), newer[0], update(7, lead(3, "Caio"))]
    assert values(deliver(job, seed, deal_updates=stale), "name", "leads") == [
        ("Caio", 2)
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_applied_exactly_once_despite_commit_failure(
    deliver, monkeypatch, after_commit
):
    original_commit = TableStore.commit

    def failing_commit(store, **metadata):
        if after_commit:
            original_commit(store, **metadata)
        raise OSError("stopped")

    assert values(deliver(corrections.DailyFunnel)) == []
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(TableStore, "commit", failing_commit)
        deliver(corrections.DailyFunnel, deals=[deal(sold="07-03", price=10)])
    assert values(deliver(corrections.DailyFunnel), "revenue") == [10]


def test_stateful_job_recovers_after_batch_replay(deliver, monkeypatch):
    original_commit = TableStore.commit

    def commit_then_fail(store, **metadata):
        original_commit(store, **metadata)
        raise OSError("stopped")

    assert values(deliver(jobs.CoverageDaily)) == []
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(TableStore, "commit", commit_then_fail)
        deliver(jobs.CoverageDaily, deals=[deal()])
    daily_df = deliver(jobs.CoverageDaily, deals=[deal(source_id="")])
    assert values(daily_df, "leads", "tracked", "below_alert") == [(2, 1, True)]


def test_replay_is_idempotent(spark, source, output):
    tables = source(deals=[deal()] * 6)
    for _ in range(2):
        assert values(
            queries.stream_coverage_daily(spark, tables, output=output), "leads"
        ) == [6]
    assert TableStore(spark, f"{output}/result").notes["batch"] == 2


def test_updated_deal_is_stored_once_even_if_excluded_from_totals(
    spark, deliver, tmp_path
):
    def process_updates(*updates):
        totals = values(deliver(job, seed, deal_updates=list(updates)), "name", "leads")
        stored_df = TableStore(spark, str(tmp_path / "job" / "result")).read(
            contributions_table
        )
        return totals, values(stored_df, "deal_id")

    job = corrections.SdrCohorts
    seed = {"deals": [deal(1, employee_name="Ana")] * 2}
    contributions_table = job(spark, "", "")._contributions
    first_batch = [
        *[update(11, deal(1, employee_name="Bia"))] * 2,
        update(12, deal(2)),
        update(13, deal(3, None, employee_name="Bia")),
        update(14, deal(4, employee_name=""), deleted=True),
    ]
    assert process_updates(*first_batch) == ([("Bia", 1)], [1, 2, 3, 4])
    stale = [update(n, deal(n, employee_name="Caio")) for n in (1, 3, 4)]
    assert process_updates(*stale, update(15, deal(2, employee_name=""))) == (
        [("", 1), ("Bia", 1)],
        [1, 2, 3, 4],
    )


@pytest.mark.parametrize(
    ("job", "step"),
    [
        (corrections.DailyFunnel, r"Filter .*\(start_date#\d+ >= "),
        (corrections.SdrCohorts, r"partial_max\(struct\(updated_at"),
        (corrections.SellerMonthly, r"partial_sum\(sales#"),
    ],
)
def test_batch_does_not_recompute_aggregations(deliver, plans_run, job, step):
    lead = deal(booked="07-01", sold="07-02", employee_name="Ana")
    rows = {"deals": [lead], "appointments": [visit()], "sales_orders": [order()]}
    deliver(job, read=False, deal_updates=[update(1, lead)], **rows)
    plans_run.clear()
    deliver(job, read=False, deal_updates=[update(2, lead)], **rows)
    assert len(re.findall(step, "\n".join(plans_run))) == 1


@pytest.mark.parametrize("job", [corrections.SellerMonthly, corrections.SdrCohorts])
def test_batch_increments_daily_totals_without_reading_result_table(
    spark, deliver, source, shares_read, job
):
    edge_cases = [
        (1, "07-01", "Ana"),
        (2, None, "Ana"),
        (3, "07-01", None),
        (4, "07-02", ""),
    ]
    deals = [deal(n, created, employee_name=name) for n, created, name in edge_cases]
    orders = [
        order(n, created, seller=name, customer_id=None)
        for n, created, name in edge_cases
    ]
    updates = [update(n, deal(n, employee_name="Bia")) for n in (1, 2)]
    deliver(job, {"deals": deals * 2}, read=False, sales_orders=orders)
    monthly_df = deliver(job, sales_orders=orders * 2, deal_updates=updates * 2)
    assert shares_read and job.result.name not in shares_read
    tables = Tables.open(
        spark, source(deals=deals * 2, sales_orders=orders * 3, deal_updates=updates)
    )
    if job is corrections.SellerMonthly:
        expected = monthly.seller_monthly(tables.sales_orders, DEFAULTS)
    else:
        expected = monthly.sdr_monthly(
            apply_updates(tables.deals, tables.deal_updates), DEFAULTS
        )
    assert values(monthly_df, *expected.columns) == values(expected)
