"""Term text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters stripped from both ends of a term: all that Unicode calls white space.
WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_term(term) -> Column:
    """Leading and trailing white space removed, then lower-cased (accents kept).

    A character-set trim rather than a regular expression, since this runs on
    every landed point.
    """
    c = F.col(term) if isinstance(term, str) else term
    return F.lower(F.trim(c, F.lit(WHITE_SPACE)))


def term_key(term) -> Column:
    """Normalised term with spaces made underscores: the term's column name."""
    return F.translate(normalize_term(term), " ", "_")
