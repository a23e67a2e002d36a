"""Code normalisation, label lookups and banding rules as Column expressions.

Codes in the source databases arrive in mixed case, with stray blanks and, for
some observation names, with accents in composed or decomposed form.  Every
comparison goes through ``code()`` or ``folded()`` so that spelling variants
count as one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.dates import months_between_boundaries, years_between_boundaries


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def code(x) -> Column:
    """Upper case without surrounding blanks."""
    return F.upper(F.trim(_c(x)))


# Accented letters of Portuguese text and their plain forms (same positions).
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
PLAIN = "aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC"


def unaccent(x) -> Column:
    """Drop combining marks (decomposed accents) and map composed accented letters."""
    return F.translate(F.regexp_replace(_c(x), r"\p{M}", ""), ACCENTED, PLAIN)


def folded(x) -> Column:
    """Trimmed, upper-cased and without accents: 'Montézia ' == 'MONTEZIA'."""
    return F.upper(F.trim(unaccent(_c(x))))


def sex(x="sexo") -> Column:
    """'F' or 'M' after trim and upper-case, else NULL."""
    s = code(x)
    return F.when(s.isin("F", "M"), s)


def lookup(x: Column, mapping: dict[str, str], null_label: str | None = None) -> Column:
    """Translate codes through a fixed map; NULL gets ``null_label``, unknown codes NULL."""
    m = F.create_map(*[v for k, lab in mapping.items() for v in (F.lit(k), F.lit(lab))])
    out = F.try_element_at(m, x)
    if null_label is not None:
        out = F.when(x.isNull(), F.lit(null_label)).otherwise(out)
    return out


# Exit codes of t_paciente.codestado and their report labels.
EXIT_LABELS = {
    "ABANDONO": "Abandon",
    "SUSPENDER TRATAMENTO": "ART Suspend",
    "TRANSFERIDO PARA": "Transferred Out",
    "OBITOU": "Dead",
    "OBITO": "Dead",
}
TRANSFER_CODE = "TRANSFERIDO PARA"
DEATH_CODES = ("OBITOU", "OBITO")


def exit_label(x="codestado") -> Column:
    """Report label of an exit code; unrecognised codes give NULL."""
    return lookup(code(x), EXIT_LABELS)


def vl_suppression(result: Column, suppressed="SUPPRESSED", not_suppressed="NOT SUPPRESSED",
                   threshold: float = 1000.0) -> Column:
    """Below ``threshold`` is suppressed; NULL stays NULL."""
    return F.when(result < threshold, F.lit(suppressed)).when(result >= threshold, F.lit(not_suppressed))


def cd4_severity(result: Column) -> Column:
    """<200 Severe, 200-349 Advanced, 350-499 Mild, >=500 Not significant (349.5 falls in no band)."""
    return (F.when(result < 200, "Severe")
            .when(result.between(200, 349), "Advanced")
            .when(result.between(350, 499), "Mild")
            .when(result >= 500, "Not significant"))


def dispensing_class(days: Column) -> Column:
    """Days supplied 21-35 '1M', 83-97 '3M', 173-187 '6M'; everything else, NULL too, 'Other'."""
    return (F.when(days.between(21, 35), "1M")
            .when(days.between(83, 97), "3M")
            .when(days.between(173, 187), "6M")
            .otherwise("Other"))


def age_band_months(birth, as_of) -> Column:
    """Band on boundary months from birth: '0-11 mths', '1-4', five-year bands to '35-39', '40+'."""
    m = months_between_boundaries(birth, as_of)
    y = F.floor(m / 12).cast("int")
    lo = (F.floor(y / 5) * 5).cast("int")
    five = F.concat(lo.cast("string"), F.lit("-"), (lo + 4).cast("string"))
    return (F.when(m.isNull() | (m < 0), F.lit(None).cast("string"))
            .when(m < 12, "0-11 mths")
            .when(m < 60, "1-4")
            .when(m < 480, five)
            .otherwise("40+"))


def age_band_years(age: Column) -> Column:
    """'0-4' to '45-49' and '50+' above 50; exactly 50, negative or NULL give NULL."""
    lo = (F.floor(age / 5) * 5).cast("int")
    return (F.when((age >= 0) & (age < 50),
                   F.concat(lo.cast("string"), F.lit("-"), (lo + 4).cast("string")))
            .when(age > 50, "50+"))


def age_group(age: Column) -> Column:
    """'Peds' under 15, otherwise (NULL too) 'Adults'."""
    return F.when(age < 15, "Peds").otherwise("Adults")


def time_on_art_band(start, as_of) -> Column:
    """Band on boundary years on ART: '<1', '1-2', '3-4', '>5'; exactly five years falls in no band."""
    y = years_between_boundaries(start, as_of)
    return (F.when(y < 1, "<1").when(y.between(1, 2), "1-2").when(y.between(3, 4), "3-4")
            .when(y > 5, ">5"))
