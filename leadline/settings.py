"""Run configuration: the run date, the tenants and all configurable business rules."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from fractions import Fraction
from pathlib import Path
from typing import Any, Self

from leadline.periods import ALL_DAYS, Period, calendar_presets

Patterns = tuple[str, ...]
Limits = tuple[float, float]


@dataclass(frozen=True)
class CrmCodes:
    """CRM status codes for appointments and orders."""

    attended: int = 5
    no_show: tuple[int, ...] = (6, 8)
    void_orders: tuple[str, ...] = ("CANCELED", "ABANDONMENT")


@dataclass(frozen=True)
class FunnelRules:
    """Rules for identifying evaluation visits, classifying them by product and grading rates."""

    lookback_days: int = 90
    # Products in order of precedence, each with its service name patterns.
    products: tuple[tuple[str, Patterns], ...] = (
        ("Lentes", ("Lentes",)),
        ("Protocolo", ("Protocolo",)),
        ("HOF", ("Harmoniza",)),
        ("Implante", ("Implant",)),
    )
    other_product: str = "Outros"
    # Service name patterns for evaluations, and for other visits that identify a deal's product.
    evaluations: Patterns = (
        "Avali%Lentes",
        "Avali%Protocolo",
        "Avali%Harmoniz",
        "Avali%Implant",
    )
    other_product_visits: Patterns = ("Implant",)
    attendance_band: Limits = (25, 50)
    conversion_band: Limits = (40, 60)
    good_headline_pct: float = 50

    @property
    def product_names(self) -> list[str]:
        """The configured product names, in order of precedence."""
        return [name for name, _ in self.products]


@dataclass(frozen=True)
class TeamRules:
    """Roster eligibility rules and thresholds for grading team members' rates."""

    # Name patterns for house accounts, which do not represent real people.
    house_sellers: Patterns = ("Cl%nica", "Renegocia", "Administrador")
    house_sdrs: Patterns = ("Administrador",)
    min_seller_revenue: int = 50_000
    min_sdr_leads: int = 5
    min_evaluator_attended: int = 5
    podium: int = 3
    sdr_attendance_band: Limits = (25, 50)
    sdr_conversion_band: Limits = (30, 50)
    evaluator_conversion_band: Limits = (35, 55)


@dataclass(frozen=True)
class CoverageRules:
    """Causes of tracking loss and thresholds for tracking coverage."""

    lookback_days: int = 30
    # Causes of tracking loss, each with the lead origins (exact match) that map to it.
    causes: tuple[tuple[str, tuple[str, ...]], ...] = (
        (
            "Orgânico / não-Meta (esperado)",
            (
                "Instagram Orgânico",
                "Whatsapp Orgânico",
                "Facebook Orgânico",
                "Indicação",
                "Outros",
                "Google Tráfego Pago",
            ),
        ),
        ("Cadastro — parâmetro perdido", ("Facebook Tráfego Pago",)),
        ("WhatsApp CTWA — clique não repassado", ("Whatsapp Tráfego Pago",)),
    )
    no_origin_cause: str = "Sem origem no CRM (integração números)"
    other_cause: str = "Instagram/Direct — sem integração"
    # Origins whose leads come from the ads in ad_spend, even when the ad ID was not tracked.
    paid_origins: tuple[str, ...] = ("Facebook Tráfego Pago", "Whatsapp Tráfego Pago")
    green_pct: float = 75
    yellow_pct: float = 60
    alert_pct: float = 70
    target_pct: float = 85
    regression_points: float = 10


@dataclass(frozen=True)
class AdRules:
    """Evaluation windows and verdict thresholds for ad performance."""

    retention_days: int = 130
    # A lead takes about nine days to reach a visit, so recent days are excluded from evaluation.
    window_days_back: int = 21
    recent_days_back: int = 7
    # Funnel types in order of precedence (form, then chat), with their campaign name patterns.
    funnel_types: tuple[tuple[str, Patterns], ...] = (
        ("cadastro", ("CADASTRO", "TYPEBO")),
        ("mensagem", ("[MSG", "MSG]", "WHAT", "DIRECT")),
    )
    chat_funnel: str = "mensagem"
    other_funnel: str = "outros"
    mixed_funnel: str = "misto"
    # Regular expressions for parsing ad names: creative code, file extension, copy suffix.
    creative_code: str = r"\[\p{Nd}{2,3}\]"
    file_extension: str = r"(?iu)\.(mp4|mov|jpg|png|jpeg)"
    copy_suffix: str = r"(?isu)C[óo]pia.*"
    creative_key_length: int = 40
    unnamed_creative: str = "(sem nome)"
    learning_days: int = 21
    learning_leads: int = 150
    broken_coverage_pct: float = 40
    broken_coverage_conversations: int = 50
    scale_below: float = 700
    cut_above: float = 1500
    wasted_spend: float = 1500
    material_recent_spend: float = 50
    material_spend: float = 300
    normal_cost_per_lead: Limits = (14, 22)
    scale_factor: float = 1.2
    cut_factor: float = 0.5
    # A reallocated budget is bounded by these multiples of the current one, since an ad's response
    # is only known near its observed spend. The fitted elasticity is clamped to its own limits.
    budget_limits: Limits = (0.5, 2.0)
    elasticity_limits: Limits = (0.05, 0.95)


@dataclass(frozen=True)
class StorageLayout:
    """How stored tables are bucketed into folders by ID. Fixed once a store has been created."""

    ids_per_range: int = 1 << 20
    buckets: int = 4096

    def bucket_of(self, column: str) -> str:
        """Return the SQL expression for an ID column's bucket.

        Adjacent IDs share a bucket, so a batch of recent IDs touches only a few buckets.
        """
        return f"pmod({column} div {self.ids_per_range}, {self.buckets})"

    def buckets_between(self, min_id: int, max_id: int) -> set[int]:
        """Return the buckets covering all IDs from ``min_id`` to ``max_id``, inclusive."""
        first, last = (
            int(Fraction(bound, self.ids_per_range)) for bound in (min_id, max_id)
        )
        return {
            range_index % self.buckets
            for range_index in range(first, last + 1)[: self.buckets]
        }


@dataclass(frozen=True)
class Settings:
    """The complete configuration of a run.

    Jobs never read the system clock: ``as_of`` is the reporting date, so runs are reproducible.
    Its default matches the sample tables; scheduled runs pass their own. ``tenants`` restricts a
    run to those tenants, ``history_start`` defaults to 1 January of the run date's year, and
    ``page_size`` is the number of people or ads on each stored report page.
    """

    as_of: date = date(2026, 7, 21)
    tenants: tuple[str, ...] | None = None
    history_start: date | None = None
    page_size: int = 2000
    crm: CrmCodes = CrmCodes()
    funnel: FunnelRules = FunnelRules()
    team: TeamRules = TeamRules()
    coverage: CoverageRules = CoverageRules()
    ads: AdRules = AdRules()
    layout: StorageLayout = StorageLayout()

    @classmethod
    def from_toml(cls, path: str) -> Self:
        """Load overrides of the defaults from a TOML file whose sections match the field names."""
        return _apply_overrides(
            cls(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )

    def open_ended(self) -> Self:
        """Return a copy whose funnel and history periods keep their start dates but never end."""
        lookback = (ALL_DAYS.end - self.funnel_period.start).days
        return replace(
            self,
            as_of=ALL_DAYS.end,
            history_start=self.history_period.start,
            funnel=replace(self.funnel, lookback_days=lookback),
        )

    @property
    def funnel_period(self) -> Period:
        """The date range of the funnel report."""
        return Period.days_back(self.as_of, self.funnel.lookback_days)

    @property
    def history_period(self) -> Period:
        """The date range of the monthly team and coverage metrics."""
        return Period(self.history_start or date(self.as_of.year, 1, 1), self.as_of)

    @property
    def view_period(self) -> Period:
        """The default date range of the funnel and team views."""
        return calendar_presets(self.as_of)["last_90"]

    @property
    def coverage_period(self) -> Period:
        """The date range of the daily coverage metrics and the causes of tracking loss."""
        return Period.days_back(self.as_of, self.coverage.lookback_days)

    @property
    def retained_period(self) -> Period:
        """The retention window of the ad time series."""
        return Period.days_back(self.as_of, self.ads.retention_days)

    @property
    def matured_period(self) -> Period:
        """The ad evaluation window, limited to days whose leads have had time to attend."""
        rules = self.ads
        return Period.days_back(
            self.as_of, rules.window_days_back, rules.recent_days_back + 1
        )


DEFAULTS = Settings()


def _apply_overrides(base: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = overrides.keys() - {field.name for field in fields(base)}
    if unknown_keys:
        raise ValueError(
            f"unknown settings in {type(base).__name__}: {sorted(unknown_keys)}"
        )
    values = {}
    for name, value in overrides.items():
        section = getattr(base, name)
        values[name] = (
            _apply_overrides(section, value)
            if is_dataclass(section)
            else _lists_to_tuples(value)
        )
    return replace(base, **values)


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
