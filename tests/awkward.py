"""Small source tables sampled from low-cardinality edge-case values to force collisions.

All names and text values, including the malformed ones, are synthetic.
"""

from datetime import datetime, time, timedelta
from random import Random

from tests.rows import account, day, deal, order, spend, update, visit

# Skewed sampling makes the first value of each list the hot key.
TENANTS = ["main", "", "007", "a/b=c %20*"]
NAMES = [
    "Ana",
    "Ana ",
    "\tAna\u00a0",
    "ANA",
    "",
    " ",
    "Émile",
    "Zoe",
    "𝒜da",
    "Ａda",
    None,
]
HOUSE_NAMES = ["ADMINISTRADOR", "Clara\nMonica", "Renegociação"]
AD_IDS = [
    "120000000000000001",
    "9",
    "10",
    "",
    "null",
    " 9",
    None,
    *(f"ad{n}" for n in range(9)),
]
CLICK_IDS = [None, None, "", "null", 'a,"b"\r\nc\\', " x\r", "\\N", '""', "${x}"]
ORIGINS = [
    "Whatsapp Tráfego Pago",
    "Facebook Tráfego Pago",
    "Indicação",
    "Indicação ",
    "",
    None,
]
SERVICES = [
    "Avaliação Lentes",
    "AVALIAÇÃO\nPROTOCOLO",
    "avaliacao harmonizacao",
    "Avaliação Harmoniz.",
    "Avaliação Implante ou Lentes",
    "Avaliar implante",
    "Cirurgia Implante",
    "Lentes - Avaliação",
    "",
    None,
]
AD_NAMES = [
    "v5[116][2025].mp4 Cópia",
    "[2026][07] promo",
    "[٤٢] clip",
    "\u00a0promo.JPEG CÓPIA 2\nrest",
    "promo.m.mp4p4",
    "microscopia",
    "🦷" * 39 + " tail",
    "Cópia",
    "",
    None,
]
CAMPAIGNS = [
    "[MSG] escala",
    "whatsapp",
    "[msg] cadastro",
    "TYPEBOOT",
    "MSG escala",
    "",
    None,
]
PRICES = [None, 0, -2.5, 2.5, 0.01, 999.99, 30000, 49999.99, 123456789012345]
SPENDS = [250, 0, 0.4, 0.5, -0.5, -120, 35.5, 900, None]
BOUNDARY_DAYS = (
    "01-01 03-06 03-13 04-22 04-23 06-01 06-21 06-30 07-07 07-14 07-22".split()
)
TIMES = [time.min, time.max, time(2, 30), time(12, 0, 0, 1)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)

    def skewed_choice(choices):
        return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)

    def random_date():
        if rng.random() < 0.3:
            return day(rng.choice(BOUNDARY_DAYS)) - timedelta(rng.randrange(2))
        return day("07-23") - timedelta(rng.randrange(rng.choice([8, 25, 25, 240])))

    def random_timestamp(non_null_rate=0.96):
        if rng.random() < non_null_rate:
            return datetime.combine(random_date(), rng.choice(TIMES))
        return None

    def random_customer_key():
        return {
            "tenant": skewed_choice(TENANTS),
            "customer_id": skewed_choice([1, None, *range(2, 40)]),
        }

    def random_deal():
        return deal(
            skewed_choice(range(500)),
            random_timestamp(),
            booked=random_timestamp(0.6),
            status=rng.choice([5, 5, 6, 8, 1, None, None]),
            sold=random_timestamp(0.4),
            price=rng.choice(PRICES),
            employee_name=skewed_choice(NAMES + HOUSE_NAMES),
            source_id=skewed_choice(AD_IDS) if rng.random() < 0.6 else None,
            click_id=skewed_choice(CLICK_IDS),
            deal_origin_name=skewed_choice(ORIGINS),
            **random_customer_key(),
        )

    def random_appointment():
        return visit(
            start=random_timestamp(),
            service=skewed_choice(SERVICES),
            status=skewed_choice([5, 6, 8, 1, None]),
            service_budget=skewed_choice([True, True, True, False, None]),
            order_id=skewed_choice([1, None, None, *range(2, 150)]),
            employee_name=skewed_choice(NAMES),
            **random_customer_key(),
        )

    def random_order():
        return order(
            rng.randrange(1, 120),
            random_timestamp(),
            rng.choice(PRICES),
            skewed_choice(NAMES + HOUSE_NAMES),
            status=skewed_choice(
                ["PAID", "OPEN", "", "canceled", "CANCELED", "ABANDONMENT", None]
            ),
            **random_customer_key(),
        )

    def random_spend():
        tenant = skewed_choice(TENANTS)
        source_id = skewed_choice(AD_IDS)
        ad_index = AD_IDS.index(source_id) + (rng.random() < 0.02)
        return spend(
            source_id,
            random_date() if rng.random() < 0.96 else None,
            skewed_choice(SPENDS) if ad_index % 5 < 4 else rng.choice([0, 0.1, None]),
            rng.choice([None, 0, 1, 30]),
            tenant=tenant,
            account_id=(
                f"{TENANTS.index(tenant)}-{ad_index % 4}"
                if rng.random() < 0.95
                else None
            ),
            ad_name=AD_NAMES[ad_index % len(AD_NAMES)],
            ad_campaign_name=CAMPAIGNS[ad_index % len(CAMPAIGNS)],
        )

    def generate_with_duplicates(make_row, size):
        rows = [make_row() for _ in range(size)]
        rows += rng.choices(rows, k=size // 10) + rows[:1] * 20
        rng.shuffle(rows)
        return rows

    sequence_numbers = iter(range(1_000_000))
    return {
        "deals": generate_with_duplicates(random_deal, 1500),
        "deal_updates": generate_with_duplicates(
            lambda: update(
                next(sequence_numbers),
                random_deal(),
                skewed_choice(["07-25", "07-26"]),
                rng.random() < 0.2,
            ),
            400,
        ),
        "appointments": generate_with_duplicates(random_appointment, 900),
        "sales_orders": generate_with_duplicates(random_order, 500),
        "ad_spend": generate_with_duplicates(random_spend, 1200),
        "ad_accounts": [
            account(
                f"{tenant_index}-{account_index}",
                account_index < 2 - tenant_index % 2,
                tenant,
            )
            for tenant_index, tenant in enumerate([*TENANTS[:3], "no facts"])
            for account_index in range(3)
        ],
    }
