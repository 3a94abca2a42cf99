"""Importing the town list from a CSV file by its header."""

from __future__ import annotations

import pytest

from vejrlake.sources.locations import import_town_csv

# Made-up towns: Danish letters, spaces, quotes, a comma and a line break inside a value, a decimal comma and blanks.
TOWNS = [(" Nørre \"Ås\"", " 55.5 ", "9.25"), ("By, ved\nfjorden", "56", "-1.5"), ("Komma", "55,5", "9"), ("Blank", "", "9"), ("To", "1", "2"), ("To", "1", "2")]
EXPECTED = sorted([(" Nørre \"Ås\"", 55.5, 9.25), ("By, ved\nfjorden", 56.0, -1.5), ("To", 1.0, 2.0), ("To", 1.0, 2.0)])


def _file(folder, header: list[str]) -> str:
    def field(town, name):
        value = dict(zip(("city", "lat", "lng"), town)).get(name, "Region, Syd")
        return '"' + value.replace('"', '""') + '"' if set(value) & set(',"\n') else value

    path = folder / "towns.csv"
    path.write_bytes("\n".join([",".join(header), *(",".join(field(t, name) for name in header) for t in TOWNS)]).encode("latin-1"))
    return str(path)


@pytest.mark.parametrize("header", [["city", "lat", "lng"], ["admin_name", "lng", "city", "extra", "lat"]])
def test_any_column_order_gives_the_same_towns(spark, tmp_path, header):
    assert sorted(map(tuple, import_town_csv(spark, _file(tmp_path, header)).collect())) == EXPECTED


def test_a_missing_column_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="lng"):
        import_town_csv(spark, _file(tmp_path, ["city", "lat", "country"]))
