"""Reading salaries out of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of work in a year for a full-time job (35 h a week), used to turn an
# hourly wage into a yearly one.
HOURS_PER_YEAR = 1607


def yearly_salary(text) -> Column:
    """A yearly salary in euros read from free text, NULL when there is none.

    Amounts are the numbers in the text (``41000,00``, ``45k``, ``2 300``, with
    plain or non-breaking spaces); several form a range, of which the middle is
    taken.  A ``k`` suffix multiplies by 1000, for both ends of ``35-40k``;
    ``mensuel`` or ``/mois`` multiplies by 12 and ``horaire`` or ``/h`` by the
    hours of a working year.  The number of months paid (``sur 12 mois``) is no
    amount.
    """
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    t = F.regexp_replace(t, r"[\s\u00A0\u202F]+", " ")
    t = F.regexp_replace(t, r"sur \d+([.,]\d+)? mois", "")
    t = F.regexp_replace(t, r"(\d) (\d{3})(?!\d)", "$1$2")
    t = F.regexp_replace(t, r"(\d+(?:[.,]\d+)?) ?- ?(\d+(?:[.,]\d+)? ?k)", "$1k - $2")
    nums = F.regexp_extract_all(t, F.lit(r"(\d+(?:[.,]\d+)?\s*k?)"), 1)

    def amount(s):
        base = F.regexp_replace(F.regexp_replace(s, r"[\sk]", ""), ",", ".").try_cast("double")
        return F.when(s.contains("k"), base * 1000).otherwise(base)

    vals = F.transform(nums, amount)
    mean = (F.array_min(vals) + F.array_max(vals)) / 2
    factor = (
        F.when(t.rlike("mensuel|/ ?mois|par mois"), F.lit(12.0))
        .when(t.rlike("horaire|/ ?h\\b|de l'heure"), F.lit(float(HOURS_PER_YEAR)))
        .otherwise(F.lit(1.0))
    )
    y = mean * factor
    return F.when(y > 0, y)
