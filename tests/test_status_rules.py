"""Current-on-treatment and retention rules on hand-built patients, one per branch.

All patients, facilities and dates below are made up for the test.
"""

import datetime as dt

from cohortflow.plans import retention, treatment
from cohortflow.sources.tables import Tables
from helpers import write_tables

E = "2019-12-21"


def _p(nid, **kw):
    row = {"nid": nid, "hdd": "H1", "accessfilepath": "src1", "dataabertura": "2015-01-01",
           "datainiciotarv": "2015-01-10", "sexo": "F", "datanasc": "1990-01-01"}
    row.update(kw)
    return row


def _t(nid, d, nd, i, src="src1", dias=30):
    return {"idtarv": i, "nid": nid, "datatarv": d, "dataproxima": nd, "dias": dias,
            "accessfilepath": src, "tipotarv": "Manter", "codregime": "TDF+3TC+DTG"}


def _s(nid, d, nd, src="src1"):
    return {"nid": nid, "dataseguimento": d, "dataproximaconsulta": nd, "accessfilepath": src}


def _status(spark, scratch, patients, pickups, consults):
    root = write_tables(scratch / "db", {"t_paciente": patients, "t_tarv": pickups,
                                          "t_seguimento": consults})
    df = treatment.tx_curr_status(Tables(spark, root), E)
    return {r["nid"]: (r["status"], r["outcome"]) for r in df.collect()}


def test_tx_curr_branches(spark, scratch):
    patients = [
        _p("A"),                                     # next pickup exactly E-28: active
        _p("B"),                                     # next pickup E-29: overdue
        _p("C"),                                     # no pickup by E
        _p("D", datasaidatarv="2019-10-01", codestado="obitou "),  # died after last visit
        _p("F", dataabertura=None),                  # never enrolled
        _p("G", datasaidatarv="2019-10-01", codestado="TRANSFERIDO PARA"),  # consult after exit
        _p("H   ", datasaidatarv="2019-11-01", codestado="CODE X"),   # unknown code, trailing blanks
    ]
    pickups = [
        _t("A", "2019-10-01", "2019-11-23", 1),
        _t("B", "2019-10-01", "2019-11-22", 2),
        _t("C", "2019-12-22", "2020-01-22", 3),
        _t("D", "2019-09-01", "2019-10-01", 4),
        _t("F", "2019-12-01", "2020-01-01", 5),
        _t("G", "2019-09-01", "2019-10-01", 6),
        _t("H", "2019-09-01", "2019-10-01", 7),
    ]
    consults = [_s("D", "2019-09-01", "2019-10-01"), _s("G", "2019-11-01", "2019-11-15"),
                _s("H", "2019-09-01", "2019-10-01")]
    got = _status(spark, scratch, patients, pickups, consults)
    assert got["A"] == ("Active", "Active")
    assert got["B"] == ("Not Active", "LTFU")
    assert got["C"] == ("Not Active", "LTFU")
    assert got["D"] == ("Not Active", "Dead")
    assert got["F"][0] == "Not Active"
    assert got["G"] == ("Not Active", "LTFU")
    assert got["H"] == ("Not Active", None)


def test_same_day_pickup_takes_latest_next_date(spark, scratch):
    patients = [_p("A")]
    pickups = [_t("A", "2019-11-01", None, 1), _t("A", "2019-11-01", "2019-12-01", 2),
               _t("A", "2019-11-01", None, 3)]
    root = write_tables(scratch / "db", {"t_paciente": patients, "t_tarv": pickups})
    row = treatment.tx_curr_status(Tables(spark, root), E).first()
    assert row["next_pickup"] == dt.date(2019, 12, 1) and row["status"] == "Active"
    tl = treatment.patient_timeline(Tables(spark, root), E).first()
    assert tl["last_next_pickup"] == dt.date(2019, 12, 1)
    assert tl["second_last_pickup"] == dt.date(2019, 11, 1) and tl["second_last_next_pickup"] is None


def test_exact_copies_count_once_in_timeline(spark, scratch):
    patients = [_p("A")]
    pickups = [_t("A", "2019-11-01", "2019-12-01", 1), _t("A", "2019-11-01", "2019-12-01", 1),
               _t("A", "2019-10-01", "2019-11-01", 2)]
    root = write_tables(scratch / "db", {"t_paciente": patients, "t_tarv": pickups})
    tl = treatment.patient_timeline(Tables(spark, root), E).first()
    assert tl["second_last_pickup"] == dt.date(2019, 10, 1)
    assert tl["first_pickup"] == dt.date(2019, 10, 1)


def test_retention_12m_thresholds(spark, scratch):
    # S = 2018-01-31 -> O = 2019-01-31; O-90 = 2018-11-02
    s = "2018-01-31"
    patients = [_p(n, datainiciotarv=s) for n in ("R", "L", "T", "N")]
    patients[2]["datasaidatarv"], patients[2]["codestado"] = "2018-06-01", "TRANSFERIDO PARA"
    patients.append(_p("Z", datainiciotarv="2019-06-01"))
    pickups = [
        _t("R", s, "2018-03-01", 1), _t("R", "2018-11-03", "2018-12-03", 2),   # O-90 < P
        _t("L", s, "2018-03-01", 3), _t("L", "2018-11-02", "2018-12-02", 4),   # P = O-90, NP > O-60? no
        _t("T", s, "2018-03-01", 5),
        _t("N", s, "2018-12-05", 6),                                           # O-60 < NP <= O
        _t("Z", "2019-06-01", "2019-07-01", 7),
    ]
    root = write_tables(scratch / "db", {"t_paciente": patients, "t_tarv": pickups})
    df = retention.retention_12m(Tables(spark, root))
    got = {r["nid"]: (r["retained_status"], r["outcome"], r["fiscal_year"]) for r in df.collect()}
    assert got["R"][:2] == ("Retained", "Retained")
    assert got["L"][:2] == ("Not Retained", "LTFU")
    assert got["T"][:2] == ("Not Retained", "Transferred Out")
    assert got["N"][:2] == ("Retained", "Retained")
    assert got["Z"][:2] == ("Not Evaluated", "Not Evaluated")
    assert got["R"][2] == 2018
    out = df.filter("nid = 'R'").first()
    assert out["outcome_date"] == dt.date(2019, 1, 31)
