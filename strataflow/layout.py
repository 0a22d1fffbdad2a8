"""Variable layout of the yearly person files.

Every name that depends on the survey's releases lives here: which columns a job
keeps, which of them are money or weights (double) and which are codes or counts
(int), the monthly coverage blocks, and the code lists used by labels.
Operators elsewhere take column names as arguments.
"""

from __future__ import annotations

import re

# Month abbreviations as they appear in the monthly coverage column names, January to December.
MONTHS = ["JA", "FE", "MA", "AP", "MY", "JU", "JL", "AU", "SE", "OC", "NO", "DE"]

# Monthly coverage sources as released: any private, employer, non-group, other group,
# marketplace exchange, Medicare, Medicaid; INS (any insurance) is released as INS{mm}{yy}X.
RAW_SOURCES = ["PRI", "PEG", "PNG", "POG", "PRX", "MCR", "MCD"]
INS_SOURCE = "INS"
MONTHLY_SOURCES = RAW_SOURCES + [INS_SOURCE]

# The ten final coverage sources after deriving OTH and SLF and renaming PRI->PRV, INS->TOT.
FINAL_SOURCES = ["PRV", "PEG", "PNG", "POG", "PRX", "MCR", "MCD", "OTH", "TOT", "SLF"]

# Payer suffixes of the spending columns: total, private, Medicare, Medicaid, self.
PAYERS = ["EXP", "PRV", "MCR", "MCD", "SLF"]
# Spending prefixes: all services, office, outpatient, emergency, inpatient, prescriptions, dental.
SPENDING_PREFIXES = ["TOT", "OBV", "OPT", "ERT", "IPT", "RX", "DVT"]

# Patterns that select the monthly block of a raw yearly file (case-insensitive, as selected).
RAW_MONTHLY_PATTERNS = [
    r"^(PRI|PEG|PNG|POG|PRX|MCR|MCD)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)\d{2}$",
    r"^INS(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)\d{2}X$",
]
# Pattern of a harmonized monthly column.
HARMONIZED_MONTHLY_PATTERN = r"^(PRI|PEG|PNG|POG|PRX|MCR|MCD|INS)[A-Z]{2}YY$"


def yy(year: str | int) -> str:
    """Two-digit year of a four-digit year."""
    return str(year)[2:]


def named_columns(year: str | int) -> list[str]:
    """The 61 named columns a job keeps from one yearly file, in release order."""
    y = yy(year)

    def spend(prefix: str) -> list[str]:
        return [f"{prefix}{pay}{y}" for pay in PAYERS]

    return (
        ["DUPERSID", "PANEL", "VARPSU", "VARSTR", f"PERWT{y}F"]
        + spend("TOT")
        + [f"OBTOTV{y}"] + spend("OBV")
        + [f"OPTOTV{y}"] + spend("OPT")
        + [f"ERTOT{y}"] + spend("ERT")
        + [f"IPDIS{y}", f"IPNGTD{y}"] + spend("IPT")
        + [f"RXTOT{y}"] + spend("RX")
        + [f"DVTOT{y}"] + spend("DVT")
        + [f"INSCOV{y}", f"REGION{y}", f"POVLEV{y}", f"POVCAT{y}"]
        + ["RACETHX", "DOBYY", "DOBMM", "SEX", f"AGE{y}X", f"MARRY{y}X",
           "DIABDX_M18", "ASTHDX", "CANCERDX", "EMPHDX"]
    )


def monthly_columns(year: str | int) -> list[str]:
    """The 96 raw monthly coverage columns of one yearly file."""
    y = yy(year)
    cols = [f"{s}{m}{y}" for s in RAW_SOURCES for m in MONTHS]
    return cols + [f"{INS_SOURCE}{m}{y}X" for m in MONTHS]


def required_columns(year: str | int) -> list[str]:
    """Every column a yearly file must carry: 61 named and 96 monthly."""
    return named_columns(year) + monthly_columns(year)


def matches_monthly(name: str) -> bool:
    """True when a raw column name belongs to the monthly coverage block."""
    return any(re.match(p, name, flags=re.IGNORECASE) for p in RAW_MONTHLY_PATTERNS)


_DOUBLE_HARMONIZED = re.compile(
    r"^(PERWTYYF|POVLEVYY|(" + "|".join(SPENDING_PREFIXES) + ")(" + "|".join(PAYERS) + ")YY)$"
)


def is_double_harmonized(name: str) -> bool:
    """True for weights, spending and poverty level (stored as double); codes are int."""
    return bool(_DOUBLE_HARMONIZED.match(name))


def harmonized_named() -> list[str]:
    """Harmonized names of the 61 named columns."""
    from strataflow.functions.names import harmonize_name

    return [harmonize_name(c, "18") for c in named_columns("2018")]


def harmonized_monthly() -> list[str]:
    """Harmonized names of the 96 monthly columns, source-major."""
    return [f"{s}{m}YY" for s in MONTHLY_SOURCES for m in MONTHS]


def month_column(source: str, month: str) -> str:
    """Harmonized monthly column of a source (PRI..MCD, INS) and month."""
    return f"{source}{month}YY"


def canonical_columns() -> list[str]:
    """Column order of a harmonized person-year row: id, year, named, monthly."""
    named = harmonized_named()
    return ["DUPERSID", "meps_year"] + [c for c in named if c != "DUPERSID"] + harmonized_monthly()


# Coded variables that carry value labels, with the description column each one gets.
LABEL_PAIRS = [
    ("RACETHX", "RACETHX_DSC"),
    ("INSCOVYY", "INSCOV_DSC"),
    ("REGIONYY", "REGION_DSC"),
    ("MARRYYYX", "MARRY_DSC"),
    ("POVCATYY", "POVCAT_DSC"),
    ("DIABDX_M18", "DIABDX_DSC"),
    ("ASTHDX", "ASTHDX_DSC"),
    ("CANCERDX", "CANCERDX_DSC"),
    ("EMPHDX", "EMPHDX_DSC"),
    ("SEX", "SEX_DSC"),
]

# Diagnosed conditions asked of adults (1 yes, 2 no).
CONDITIONS = ["DIABDX_M18", "ASTHDX", "CANCERDX", "EMPHDX"]

# Services with their use count and spending column stems (harmonized names without YY).
SERVICES = [
    ("OB", "OBTOTV", "OBV"),
    ("OP", "OPTOTV", "OPT"),
    ("ER", "ERTOT", "ERT"),
    ("IP", "IPDIS", "IPT"),
    ("RX", "RXTOT", "RX"),
    ("DV", "DVTOT", "DVT"),
]

DEFAULT_YEARS = ["2018", "2019", "2020", "2021", "2022"]
