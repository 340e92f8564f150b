"""Default reporting settings. Each job accepts the ones it uses as arguments."""

from datetime import date

from rivalgauge.periods import MonthRange

# Jobs never read the system clock, so rerunning any month gives the same result.
RUN_DATE = date(2025, 10, 15)

PROJECTS = ("market_share", "key_brands", "ecommerce")

COMPANY_TYPES = ("Airline", "Hotel", "Meta", "OTA", "Retail")
MARKETPLACE = ("Meta",)
ONLINE_TRAVEL = ("Meta", "OTA")
SEGMENTS = {"marketplace": MARKETPLACE, "online_travel": ONLINE_TRAVEL}

OWN_COMPANY = "Ozzilume"
BENCHMARK_MONTHS = MonthRange(date(2024, 9, 1), date(2025, 8, 1))
BENCHMARK_COUNTRIES = (
    "Avrenia",
    "Dor'Maleth",
    "North Ansk",
    "Belquoria",
    "Zhurmand",
    "São Quirel",
    "Kethrava",
    "Pell Atoll",
    "Isle of Vrenn",
    "Ulmerre",
    "Cindral",
)
REPORT_COUNTRY = "Dor'Maleth"

LINE_CHART_START = date(2019, 11, 1)

IDENTIFIER_SALT = "rivalgauge"
