"""Reading delivered text files: lines, flight fields and the carrier directory."""

from __future__ import annotations

import pytest
from tarmac.sources.carrier_lines import read_carriers
from tarmac.sources.flight_lines import read_flights

# Made-up flight records and directory rows for the test.
REC = "2005,{m},4,5,900,900,1100,1100,AA,77,N1,120,120,100,{d},0,JFK,BOS,500,5,5,0,,0"


def _write(folder, name, lines, ending="\n"):
    path = folder / name
    path.write_bytes(ending.join(lines).encode("utf-8") + ending.encode("utf-8"))
    return path


def test_read_flights_fails_or_drops_malformed_lines(spark, tmp_path):
    _write(tmp_path, "m.csv", ["Year,Month,DayofMonth", REC.format(m=1, d=7), "",
                               "2005,1,short", REC.format(m=2, d=-3)])
    for action in (lambda df: df.count(), lambda df: df.select("month").collect()):
        with pytest.raises(Exception, match="m.csv holds a blank or short line"):
            action(read_flights(spark, str(tmp_path)))
    got = sorted((r.month, r.arr_delay) for r in
                 read_flights(spark, str(tmp_path), on_malformed="drop").collect())
    assert got == [("1", "7"), ("2", "-3")]


def test_read_flights_clean_input_passes(spark, tmp_path):
    _write(tmp_path, "ok.csv", ["year,month", REC.format(m=3, d=1)], ending="\r\n")
    assert [r.month for r in read_flights(spark, str(tmp_path)).collect()] == ["3"]


def test_read_carriers_with_or_without_header(spark, tmp_path):
    _write(tmp_path, "c.csv", ['"Code","Description"', '"AA","Alpha, Inc."', "", 'BB,Beta'])
    for header in (False, True):
        got = sorted((r.code, r.name) for r in read_carriers(spark, str(tmp_path), header).collect())
        assert got == [("AA", "Alpha, Inc."), ("BB", "Beta")]
