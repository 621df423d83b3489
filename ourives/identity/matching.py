"""Record linkage rules for customers.

Each rule derives match keys (links) from a record, and records that share a key match. There are
no pairwise comparisons, so the cost stays linear even when a third of the records are alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ourives.functions.names import normalize_name, normalize_text
from ourives.operators.frames import summarize, union_all
from ourives.operators.joins import join_parent
from ourives.storage.scratch import materialize

# Records match if all columns of any one rule are equal and non-null.
EXACT_RULES = (
    ("name", "data_nascimento"),
    ("name", "cidade", "estado"),
    ("data_nascimento", "data_cadastro", "cidade", "estado"),
)

# The feed fills unknown birth dates with 1900-01-01 or a future date.
_VALID_BIRTH_DATE_SQL = "birth > DATE '1900-01-01' AND birth <= signup"
# Name particles are treated as stop words because they don't help identify a person.
_NAME_PARTICLES = (
    "D",
    "DA",
    "DAS",
    "DE",
    "DEL",
    "DI",
    "DO",
    "DOS",
    "DU",
    "E",
    "LA",
    "VAN",
    "VON",
    "Y",
)


def exact_links(customers_df: DataFrame) -> DataFrame:
    """Build (`node`, `link`) rows for clean customers using `EXACT_RULES`."""
    return _build_links(
        customers_df.withColumn("name", normalize_name("nome")), *EXACT_RULES
    )


def fuzzy_links(versions_df: DataFrame) -> DataFrame:
    """Build (`node`, `link`) rows that match customers despite typos and surname or city changes.

    All valid versions of a record are used, so previous names and cities also match. Case, accents
    and punctuation are ignored. Weaker name matches require more supporting attributes:

    - Full name, city and state. If valid birth dates show that several people in the city share
      the name, the sign-up date must also match.
    - Name differing by one typo or by spacing, plus a valid birth date. A name of four or more
      words may also omit its last surname.
    - Name ignoring the last surname, plus a valid birth date and either city or sign-up date.
    - Any non-particle word of the name, plus a valid birth date, sign-up date and city.
    """
    records_df = versions_df.withColumns(
        {
            "name": normalize_text("nome"),
            "city": normalize_text("cidade"),
            "state": normalize_text("estado"),
        }
    ).selectExpr(
        "id_cliente",
        "name",
        "city",
        "state",
        "data_nascimento AS birth",
        "data_cadastro AS signup",
    )
    records_df = materialize(records_df.distinct())

    valid_birth_df = records_df.where(_VALID_BIRTH_DATE_SQL)
    without_last_surname = "regexp_extract(name, '^([^ ]+ .*) ', 1)"
    name_forms_df = valid_birth_df.selectExpr(
        "*", f"explode(array(name, {without_last_surname})) AS form"
    )
    name_forms_df = name_forms_df.where("form != ''")
    long_forms_df = name_forms_df.where("form = name OR size(split(form, ' ', 3)) = 3")
    unspaced_df = long_forms_df.selectExpr("*", "replace(form, ' ') AS letters")
    words_df = valid_birth_df.selectExpr("*", "explode(split(name, ' ')) AS word")
    links_df = union_all(
        [
            _build_links(_drop_ambiguous_names(records_df), ("name", "city", "state")),
            _build_links(records_df, ("name", "city", "state", "signup")),
            _build_links(unspaced_df, ("letters", "birth")),
            _build_links(
                _generate_deletion_variants(long_forms_df), ("context", "variant")
            ),
            _build_links(
                name_forms_df, ("form", "birth", "city"), ("form", "birth", "signup")
            ),
            _build_links(
                words_df.where(f"word NOT IN {_NAME_PARTICLES}"),
                ("word", "birth", "signup", "city"),
            ),
        ]
    )
    return links_df.selectExpr("node", "unhex(md5(link)) AS link")


def _drop_ambiguous_names(records_df: DataFrame) -> DataFrame:
    """Drop records whose name, city and state occur with more than one valid birth date."""
    keys = ["name", "city", "state"]
    birth_conflicts_df = summarize(
        records_df.where(_VALID_BIRTH_DATE_SQL),
        keys,
        "min(birth) < max(birth) AS conflict",
    )
    ambiguous_keys_df = materialize(birth_conflicts_df.where("conflict").select(*keys))
    return join_parent(
        records_df, ambiguous_keys_df, keys, "left_anti", spread_by="id_cliente"
    )


def _generate_deletion_variants(name_forms_df: DataFrame) -> DataFrame:
    """Hash each word's `context` in its name and each `variant` with at most one letter deleted.

    Words that differ by one deletion, insertion, substitution or transposition share a variant.
    Variants are generated only where different words share a context: the same birth date and
    remaining words. The last letter of a given name is never deleted, since it may be all that
    distinguishes twins such as Paulo and Paula.

    A sequence is hashed as the XOR of its (position, element) hashes. Removing an element then
    takes constant time, so the cost is linear in the length of the name.
    """
    word_hashes_sql = "transform(words, (word, place) -> xxhash64(place, word))"
    word_contexts_df = materialize(
        name_forms_df.selectExpr("id_cliente", "birth", "split(form, ' ') AS words")
        .selectExpr(
            "*",
            f"aggregate({word_hashes_sql}, 0L, (so_far, part) -> so_far ^ part) AS whole",
        )
        .selectExpr(
            "id_cliente", "birth", "whole", "posexplode(words) AS (place, word)"
        )
        .selectExpr(
            "id_cliente",
            "word",
            "length(word) AS size",
            "place = 0 AS given",
            "xxhash64(birth, place, whole ^ xxhash64(place, word)) AS context",
            "monotonically_increasing_id() AS blank",
        )
    )
    candidates_df = summarize(
        word_contexts_df,
        ["context"],
        "min(xxhash64(word)) < max(xxhash64(word)) AS varies",
    )
    candidates_df = materialize(candidates_df.where("varies").select("context"))
    letters_df = join_parent(
        word_contexts_df, candidates_df, ["context"], "left_semi", spread_by="blank"
    ).selectExpr(
        "* EXCEPT (word)",
        "posexplode(array_append(split(word, ''), '')) AS (at, letter)",
    )
    # Letters before the deleted one keep their positions, and those after it shift left by one.
    # Deleting the empty sentinel at the end yields the original word.
    unshifted_hash, shifted_hash = (
        f"IF(at < size, xxhash64(at - {shift}, letter), 0)" for shift in (0, 1)
    )
    variant_sql = (
        f"bit_xor({unshifted_hash} ^ {shifted_hash}) OVER (PARTITION BY blank ORDER BY at) ^ {unshifted_hash}"
        f" ^ bit_xor({shifted_hash}) OVER (PARTITION BY blank) AS variant"
    )
    return letters_df.selectExpr("*", variant_sql).where(
        "NOT (given AND at = size - 1)"
    )


def _build_links(records_df: DataFrame, *rules: Sequence[str]) -> DataFrame:
    """Emit one link per record and rule, skipping rules where any column is null.

    The link is a JSON match key containing the rule's column names and values.
    """
    link_exprs = []
    for rule in rules:
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in rule)
        link_exprs.append(
            f"IF({all_not_null}, to_json(struct({', '.join(rule)})), NULL)"
        )
    stack_sql = f"stack({len(link_exprs)}, {', '.join(link_exprs)}) AS (link)"
    return records_df.selectExpr("id_cliente AS node", stack_sql).where(
        "link IS NOT NULL"
    )
