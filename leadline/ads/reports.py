"""Build and read the two ad reports: the interactive scoreboard dataset and the weekly snapshot."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from leadline.ads import verdicts
from leadline.ads.catalog import funnel_type
from leadline.ads.series import ACTIVE_DAY, MEASURES, PERIOD_COLUMNS, AdData, ad_presets
from leadline.crm import AD_KEY
from leadline.functions.sql import case_when, exprs, literal, record, sums
from leadline.operators.calendar import IN_PERIOD, compact_days
from leadline.operators.ordering import with_row_numbers
from leadline.operators.rows import union_by_name
from leadline.periods import Period
from leadline.settings import Settings
from leadline.storage.reports import select_struct_fields, paginate, report

AD_DATASET = report(
    "ad_dataset",
    """gerado_em DATE, base DATE, retain INT, accounts ARRAY<STRUCT<id: STRING, nome: STRING>>,
    ads ARRAY<STRUCT<id: STRING, acc: STRING, ad: STRING, camp: STRING, cr: STRING, pg: DATE,
        ug: DATE, d: MAP<STRING, ARRAY<BIGINT>>>>""",
    paged=["ads"],
)
SNAPSHOT_REPORT = report(
    "scoreboard",
    """gerado_em DATE, janela STRUCT<inicio: DATE, fim: DATE>,
    resumo STRUCT<ads_no_placar: BIGINT, gasto_janela: BIGINT, comparecimentos: BIGINT,
        vendas_janela: BIGINT, cobertura_7d: DOUBLE, cobertura_semana_anterior: DOUBLE,
        alerta_cobertura: STRING>,
    anuncios ARRAY<STRUCT<id: STRING, ad: STRING, camp: STRING, gasto_janela: BIGINT,
        gasto_7d: BIGINT, leads: BIGINT, compareceu: BIGINT, vendas: BIGINT, pct_agendou: DOUBLE,
        pct_compareceu: DOUBLE, cobertura: DOUBLE, cpl: DOUBLE, custo_comp: DOUBLE,
        idade_dias: INT, cor: STRING, acao: STRING>>""",
    paged=["anuncios"],
)

# Mappings from the field names the dashboards read to internal column names.
_DATASET_AD_FIELDS = {
    "id": "source_id",
    "acc": "account_id",
    "ad": "ad_name",
    "camp": "campaign",
    "cr": "creative_key",
    "pg": "first_spend_day",
    "ug": "last_spend_day",
    "d": "series",
}
_SNAPSHOT_AD_FIELDS = {
    "id": "source_id",
    "ad": "ad_name",
    "camp": "campaign",
    "gasto_janela": "spend",
    "gasto_7d": "recent_spend",
    "leads": "leads",
    "compareceu": "attended",
    "vendas": "sales",
    "pct_agendou": "booking_pct",
    "pct_compareceu": "attendance_pct",
    "cobertura": "coverage_pct",
    "cpl": "cost_per_lead",
    "custo_comp": "cost_per_attendance",
    "idade_dias": "age_days",
    "cor": "verdict",
    "acao": "action",
}
_SUMMARY_FIELDS = {
    "ads_no_placar": "ads",
    "gasto_janela": "spend",
    "comparecimentos": "attended",
    "vendas_janela": "sales",
    "cobertura_7d": "current_pct",
    "cobertura_semana_anterior": "previous_pct",
    "alerta_cobertura": "alert",
}
_AD_ATTRIBUTE_COLUMNS = [
    "account_id",
    "ad_name",
    "campaign",
    "creative_key",
    "first_spend_day",
]


def pack_series(daily_df: DataFrame, period: Period) -> DataFrame:
    """Return one row per active ad, with a ``series`` map of day offset to measures.

    Offsets are counted from the start of ``period``.
    """
    entry_expr = (
        f"struct(datediff(day, {literal(period.start)}), array({', '.join(MEASURES)}))"
    )
    map_expr = f"map_from_entries(sort_array(collect_list({entry_expr})))"
    series_expr = f"CAST({map_expr} AS MAP<STRING, ARRAY<BIGINT>>) AS series"
    return (
        daily_df.repartition(*AD_KEY)
        .groupBy(*AD_KEY)
        .agg(*exprs(series_expr, f"bool_or({ACTIVE_DAY}) AS active"))
        .filter("active")
        .drop("active")
    )


def unpack_series(ads_df: DataFrame) -> DataFrame:
    """Explode each ad's ``series`` into daily rows, adding each offset to the ``base`` date."""
    return ads_df.selectExpr(
        "* EXCEPT (series)", "explode(series) AS (entry, measures)"
    ).selectExpr(
        "* EXCEPT (entry, measures)",
        "int(entry) AS day_offset",
        "date_add(base, int(entry)) AS day",
        *(f"measures[{index}] AS {name}" for index, name in enumerate(MEASURES)),
    )


def dataset_documents(ad_data: AdData, tenants_df: DataFrame) -> DataFrame:
    """Build each tenant's dataset: listed accounts, and active ads with labels and packed series."""
    settings = ad_data.settings
    period = ad_data.settings.retained_period
    known_ads_df = with_row_numbers(ad_data.ads, ["tenant"], ["source_id"])
    ads_df = pack_series(ad_data.days(period), period).join(known_ads_df, AD_KEY)
    account_struct = record({"id": "account_id", "nome": "account_name"})
    accounts_df = ad_data.tables.ad_accounts.selectExpr(
        "tenant", f"{account_struct} AS account"
    )
    headers_df = (
        union_by_name([tenants_df, accounts_df, known_ads_df.select(*AD_KEY)])
        .groupBy("tenant")
        .agg(
            *exprs(
                "sort_array(collect_list(account)) AS accounts",
                "count(source_id) AS size",
            )
        )
    )
    entries_df = ads_df.selectExpr(
        "tenant", "position", f"{record(_DATASET_AD_FIELDS)} AS entry"
    )
    return paginate(headers_df, entries_df, settings.page_size).selectExpr(
        "tenant",
        "first_position",
        f"{literal(settings.as_of)} AS gerado_em",
        f"{literal(period.start)} AS base",
        f"{literal(settings.ads.retention_days)} AS retain",
        "accounts",
        "entries AS ads",
    )


def dataset_ads(documents_df: DataFrame) -> DataFrame:
    """Flatten the dataset to one row per ad, with its account name, run date and base date."""
    return documents_df.selectExpr(
        "* EXCEPT (ads)", "explode(ads) AS entry"
    ).selectExpr(
        "tenant",
        "gerado_em AS run_date",
        "base",
        "try_element_at(map_from_entries(accounts), entry.acc) AS account_name",
        *select_struct_fields("entry", _DATASET_AD_FIELDS),
    )


def dataset_totals(
    documents_df: DataFrame, settings: Settings, period: Period | None
) -> DataFrame:
    """Aggregate a published dataset into labelled per-ad totals for the scoreboard."""
    daily_df = unpack_series(dataset_ads(documents_df))
    return _labelled_totals(daily_df, settings, period and period.contains("day"))


def preset_totals(
    documents_df: DataFrame, settings: Settings, presets: Sequence[str]
) -> DataFrame:
    """Compute the same totals as ``dataset_totals`` for each preset ``period``.

    Presets are resolved against the run date of each tenant's dataset, not today's date.
    """

    def resolve_presets(run_date: date) -> dict[str, Period]:
        all_presets = ad_presets(replace(settings, as_of=run_date))
        return {name: all_presets[name] for name in presets}

    def build_periods_expr(run_date: date) -> str:
        bounds = (
            (name, period.start, period.end)
            for name, period in resolve_presets(run_date).items()
        )
        return f"array({', '.join(record(dict(zip(PERIOD_COLUMNS, map(literal, b)))) for b in bounds)})"

    run_dates = [
        row[0] for row in documents_df.select("gerado_em").distinct().collect()
    ]
    run_dates = run_dates or [settings.as_of]
    periods = [period for day in run_dates for period in resolve_presets(day).values()]
    periods += [
        Period.days_back(day, settings.ads.recent_days_back) for day in run_dates
    ]
    # Repartition while the series are still packed, so the exploded rows need no further shuffle.
    daily_df = unpack_series(dataset_ads(documents_df).repartition(*AD_KEY))
    compacted_df = compact_days(
        daily_df, [*AD_KEY, "run_date", *_AD_ATTRIBUTE_COLUMNS], MEASURES, periods
    )
    periods_expr = case_when(
        *((f"run_date = {literal(day)}", build_periods_expr(day)) for day in run_dates)
    )
    exploded_df = compacted_df.selectExpr("*", f"inline({periods_expr})")
    return _labelled_totals(exploded_df, settings, IN_PERIOD, PERIOD_COLUMNS)


def snapshot_documents(
    snapshot_df: DataFrame,
    regression_df: DataFrame,
    tenants_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the weekly scoreboard report, with its window and a summary with the coverage alert."""
    projected_df = snapshot_df.selectExpr("tenant", *_SNAPSHOT_AD_FIELDS.values())
    numbered_df = with_row_numbers(projected_df, ["tenant"], ["source_id"])
    coverage_aggs = (
        f"max({column}) AS {column}"
        for column in ("current_pct", "previous_pct", "alert")
    )
    headers_df = (
        union_by_name([tenants_df, numbered_df, regression_df])
        .groupBy("tenant")
        .agg(
            *exprs(
                "count(source_id) AS ads",
                *sums("spend", "attended", "sales"),
                *coverage_aggs,
            )
        )
        .selectExpr("tenant", "ads AS size", f"{record(_SUMMARY_FIELDS)} AS resumo")
    )
    entries_df = numbered_df.selectExpr(
        "tenant", "position", f"{record(_SNAPSHOT_AD_FIELDS)} AS entry"
    )
    window = settings.matured_period
    return paginate(headers_df, entries_df, settings.page_size).selectExpr(
        "tenant",
        "first_position",
        f"{literal(settings.as_of)} AS gerado_em",
        f"{record({'inicio': literal(window.start), 'fim': literal(window.end)})} AS janela",
        "resumo",
        "entries AS anuncios",
    )


def snapshot_ads(documents_df: DataFrame) -> DataFrame:
    """Flatten the published scoreboard to one row per ad."""
    entries_df = documents_df.selectExpr("tenant", "explode(anuncios) AS entry")
    return entries_df.selectExpr(
        "tenant", *select_struct_fields("entry", _SNAPSHOT_AD_FIELDS)
    )


def snapshot_summaries(documents_df: DataFrame) -> DataFrame:
    """Return each tenant's reporting window and summary from the published scoreboard."""
    return documents_df.selectExpr(
        "tenant",
        "janela.inicio AS window_start",
        "janela.fim AS window_end",
        *select_struct_fields("resumo", _SUMMARY_FIELDS),
    ).distinct()


def _labelled_totals(
    daily_df: DataFrame,
    settings: Settings,
    day_filter: str | None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    totals_df = verdicts.window_totals(
        daily_df, settings, day_filter, [*_AD_ATTRIBUTE_COLUMNS, *extra_keys]
    )
    return totals_df.selectExpr("*", f"{funnel_type(settings)} AS funnel_type")
