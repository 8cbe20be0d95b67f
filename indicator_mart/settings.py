"""Defaults for Brazilian telecom customer-service indicators, overridable through job arguments."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Service(NamedTuple):
    """A service catalog entry: upper-case acronym, name, and rows to skip before the sheet header."""

    acronym: str
    name: str
    skiprows: int


Catalog = Sequence[Service]

# The services loaded by default: mobile telephony, fixed broadband and fixed-line telephony.
DEFAULT_CATALOG = (
    Service("SMP", "Telefonia Celular", 8),
    Service("SCM", "Banda Larga Fixa", 8),
    Service("STFC", "Telefonia Fixa Local", 8),
)

# The headers of a sheet's two key columns.
GROUP_HEADER = "GRUPO ECONÔMICO"
INDICATOR_HEADER = "VARIÁVEL"

# Share of complaints resolved within five working days, and the count of active subscribers.
RESOLUTION_RATE = "Taxa de Resolvidas em 5 dias Úteis"
SUBSCRIBERS = "Base de assinantes ativos"

# Name prefixes of service-quality indicators: two for percentages and one for waiting times.
QUALITY_PREFIXES = ("Taxa", "Parcela", "Horas")

# Display names of the report columns that precede the group columns.
MONTH_HEADING = "Mes"
MEAN_HEADING = "Taxa de variação media"

# The groups pivoted into columns in the variation report.
REPORT_GROUPS = (
    "ALGAR",
    "CLARO",
    "EMBRATEL",
    "GVT",
    "NET",
    "NEXTEL",
    "OI",
    "SERCOMTEL",
    "SKY",
    "TIM",
    "VIACABO",
    "VIVO",
)


@dataclass(frozen=True)
class ReportSpec:
    """Variation report configuration: the output view name, indicator and groups."""

    view: str = "view_taxa_variacao_resolvidas_5_dias"
    indicator: str = RESOLUTION_RATE
    groups: tuple[str, ...] = REPORT_GROUPS

    def __post_init__(self) -> None:
        if not self.groups:
            raise ValueError("a report needs at least one group")
        if len({group.lower() for group in self.groups}) < len(self.groups):
            raise ValueError(
                "groups become column names, so they must differ in more than case"
            )


DEFAULT_REPORT = ReportSpec()
