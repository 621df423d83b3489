"""Name normalization for record matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Placeholder that the source feed uses for a missing name.
MISSING_NAME_PLACEHOLDER = "NÃO INFORMADO"

# Accented uppercase Portuguese letters and their unaccented equivalents.
_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
_UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"


def normalize_name(name_col: str) -> Column:
    """Uppercase a trimmed name and collapse spaces. Empty and placeholder names become null."""
    return expr(
        f"nullif(nullif(regexp_replace(upper({name_col}), ' +', ' '), ''), '{MISSING_NAME_PLACEHOLDER}')"
    )


def normalize_text(text_col: str) -> Column:
    """Uppercase text, strip accents and collapse non-alphanumeric separators to single spaces.

    Returns null if the trimmed result is empty or equals the missing-name placeholder.
    """
    unaccented_sql = rf"regexp_replace(translate(upper({text_col}), '{_ACCENTED}', '{_UNACCENTED}'), r'\pM', '')"
    normalized_sql = rf"trim(regexp_replace({unaccented_sql}, r'[^\pL\pN]+', ' '))"
    placeholder = MISSING_NAME_PLACEHOLDER.translate(
        str.maketrans(_ACCENTED, _UNACCENTED)
    )
    return expr(f"nullif(nullif({normalized_sql}, ''), '{placeholder}')")
