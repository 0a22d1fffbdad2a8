import pytest

from strataflow import layout
from strataflow.functions.names import harmonize_name, harmonize_names


@pytest.mark.parametrize("name,yy,out", [
    ("PRXJA19", "19", "PRXJAYY"),
    ("PRIMY19", "19", "PRIMYYY"),
    ("INSJA19X", "19", "INSJAYY"),
    ("TRIJA19X", "19", "TRIJAYYX"),
    ("PRXZZ19", "19", "PRXZZYY"),
    ("PERWT19F", "19", "PERWTYYF"),
    ("AGE19X", "19", "AGEYYX"),
    ("MARRY19X", "19", "MARRYYYX"),
    ("DIABDX_M18", "18", "DIABDX_M18"),
    ("DOBYY", "19", "DOBYY"),
    ("DUPERSID", "19", "DUPERSID"),
    ("TOTEXP22", "22", "TOTEXPYY"),
    ("OBTOTV18", "18", "OBTOTVYY"),
])
def test_rules(name, yy, out):
    assert harmonize_name(name, yy) == out


def test_first_occurrence_only():
    # a made-up name carrying the year twice
    assert harmonize_name("AB1919", "19") == "ABYY19"


def test_collision_is_an_error():
    with pytest.raises(ValueError):
        harmonize_names(["PRXJA19", "PRXJA20"], "19")


def test_every_year_harmonizes_to_the_canonical_names():
    canonical = set(layout.canonical_columns()) - {"meps_year"}
    for year in ["2017"] + layout.DEFAULT_YEARS:
        names = harmonize_names(layout.required_columns(year), layout.yy(year))
        assert set(names) == canonical
