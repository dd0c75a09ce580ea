"""Classifiers for lead attendance, visit no-shows and the product of a closed deal.

Each model is trained on data before a cutoff date and scores data from that date onwards.
"""

from datetime import date

from pyspark.sql import DataFrame

from leadline.crm import (
    CUSTOMER_KEY,
    DEAL_KEY,
    lead_attended,
    visit_attended,
    visit_missed,
)
from leadline.functions.sql import array_of, exprs, label, literal
from leadline.funnel.daily import product_of_service
from leadline.models.classifier import Classifier
from leadline.settings import Settings

# Use only features available when the lead is created, to avoid target leakage.
_LEAD_ATTENDANCE_CLASSIFIER = Classifier(
    {
        "tenant": "tenant",
        "origin": "deal_origin_name",
        "hour": "hour(created_at)",
        "tracking": "struct(source_id IS NULL, has_click)",
        "ad": "struct(tenant, source_id)",
        "sdr": "struct(tenant, employee_name)",
    }
)


def leads(deals: DataFrame, settings: Settings) -> DataFrame:
    """Return the earliest row of each dated lead, with ``attended`` true if any row attended."""
    earliest = (
        "min(struct(created_at, source_id, click_id IS NOT NULL AS has_click,"
        " deal_origin_name, employee_name)) AS earliest"
    )
    return (
        deals.filter("created_at IS NOT NULL")
        .groupBy("deal_id", "tenant")
        .agg(*exprs(earliest, f"bool_or({lead_attended(settings)}) AS attended"))
        .selectExpr(
            *DEAL_KEY, "date(earliest.created_at) AS day", "attended", "earliest.*"
        )
    )


def train_lead_attendance(leads: DataFrame, cutoff: date, model_path: str) -> None:
    """Train the attendance classifier on leads created before the cutoff."""
    _LEAD_ATTENDANCE_CLASSIFIER.train(
        leads.filter(f"day < {literal(cutoff)}"), "attended", model_path
    )


def score_lead_attendance(leads: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Predict the attendance ``probability`` of each lead created on or after the cutoff."""
    scored = _LEAD_ATTENDANCE_CLASSIFIER.score(
        leads.filter(f"day >= {literal(cutoff)}"), model_path
    )
    return scored.selectExpr(*DEAL_KEY, "day", "attended", "chances[1] AS probability")


def get_quote_visits(appointments: DataFrame, settings: Settings) -> DataFrame:
    """Return dated quote visits with a ``no_show`` label, which is null for unknown outcomes."""
    no_show = label((visit_missed(settings), True), (visit_attended(settings), False))
    visits = appointments.filter("service_budget AND start_date IS NOT NULL")
    return visits.selectExpr("*", f"{no_show} AS no_show")


def train_no_show(
    visits: DataFrame, cutoff: date, model_path: str, settings: Settings
) -> None:
    """Train the no-show classifier on visits before the cutoff that have a known outcome."""
    examples = visits.filter(f"no_show IS NOT NULL AND start_date < {literal(cutoff)}")
    _no_show_classifier(settings).train(examples, "no_show", model_path)


def score_no_show(
    visits: DataFrame, cutoff: date, model_path: str, settings: Settings
) -> DataFrame:
    """Predict the no-show ``probability`` of each visit on or after the cutoff."""
    scored = _no_show_classifier(settings).score(
        visits.filter(f"start_date >= {literal(cutoff)}"), model_path
    )
    return scored.selectExpr(
        *CUSTOMER_KEY,
        "start_date",
        "service_name",
        "no_show",
        "chances[1] AS probability",
    )


def get_closed_deals(attributed: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per closed deal whose visits map to at most one product (``known_product``).

    The other columns come from the deal's own rows and do not depend on its visits.
    """
    known_product = f"nullif(product, {literal(settings.funnel.other_product)})"
    return (
        attributed.groupBy(*DEAL_KEY)
        .agg(
            *exprs(
                "max(day) AS day",
                "max(total_price) AS price",
                f"max({known_product}) AS known_product",
                f"min({known_product}) <=> max({known_product}) AS unambiguous",
            )
        )
        .filter("unambiguous")
        .drop("unambiguous")
    )


def train_product(
    closed_deals: DataFrame, cutoff: date, model_path: str, settings: Settings
) -> None:
    """Train the product classifier on deals with a known product that closed before the cutoff."""
    product_index = (
        f"array_position({array_of(settings.funnel.product_names)}, known_product) - 1"
    )
    _product_classifier(settings).train(
        closed_deals.filter(_is_product_training_row(cutoff)), product_index, model_path
    )


def score_product(
    closed_deals: DataFrame, cutoff: date, model_path: str, settings: Settings
) -> DataFrame:
    """Predict the most likely product of every deal outside the training set."""
    scored = _product_classifier(settings).score(
        closed_deals.filter(f"NOT {_is_product_training_row(cutoff)}"), model_path
    )
    argmax = "int(array_position(chances, array_max(chances)))"
    predicted = f"element_at({array_of(settings.funnel.product_names)}, {argmax})"
    return scored.selectExpr(
        *DEAL_KEY, "day", "known_product", f"{predicted} AS predicted_product"
    )


def _no_show_classifier(settings: Settings) -> Classifier:
    features = {
        "tenant": "tenant",
        "hour": "hour(start_date)",
        "weekday": "dayofweek(start_date)",
        "product": product_of_service(settings),
    }
    return Classifier(features)


def _product_classifier(settings: Settings) -> Classifier:
    """Build the product classifier.

    Products differ mostly in price. Wide price bins help it generalise from a small training set.
    """
    features = {
        "tenant": "tenant",
        "wide_band": "floor(log2(price))",
        "shifted_band": "floor(log2(price) + 0.5)",
        "narrow_band": "floor(4 * log2(price))",
    }
    num_classes = len(settings.funnel.products)
    return Classifier(features, num_classes, prior_precision=2.0)


def _is_product_training_row(cutoff: date) -> str:
    return f"(known_product IS NOT NULL AND day < {literal(cutoff)})"
