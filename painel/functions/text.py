"""Text expressions: accent folding and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with diacritics and their base letters, position by position,
# followed by the ordinal indicators, which compatibility decomposition turns
# into plain letters.
_ACCENTED = "áàâãäåāăąçćčďéèêëēėęěíìîïīįľłñńňóòôõöøōőŕřśšťúùûüūůűųýÿźżžªº"
_PLAIN = "aaaaaaaaacccdeeeeeeeeiiiiiillnnnoooooooorrsstuuuuuuuuyyzzzao"
assert len(_ACCENTED) == len(_PLAIN)


def fold_accents(col: Column | str) -> Column:
    """Lower-case, strip diacritics and drop any remaining non-ASCII character.

    ``'Unidade da Federação (Código)'`` becomes ``'unidade da federacao (codigo)'``.
    Runs as native expressions (lower, translate, regexp_replace).
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    c = F.translate(c, _ACCENTED, _PLAIN)
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def tax_label(col: Column | str) -> Column:
    """Display label of a tax key: underscores to spaces, upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, "_", " "))


def table_id_from_file_name(col: Column | str) -> Column:
    """Statistics table id from a landed file name (``pnad_5436.json.gz`` -> ``'5436'``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, r"^[a-z]+_([0-9]+)", 1), F.lit(""))
