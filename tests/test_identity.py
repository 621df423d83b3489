"""Fuzzy matching merges duplicate customer records without merging similar but distinct people.

All customer data is synthetic.
"""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from ourives.feeds import CLIENTES
from ourives.identity import jobs
from ourives.identity.matching import fuzzy_links
from tests.support import (
    make_dataframe,
    query_clean_data,
    collect_sorted_rows,
    sample_dir,
    write_tables,
)

LONG_NAME = "Pedro " + "de Alcântara " * 200
# Fields: expected person ID, customer ID, name, birth date, city and sign-up date.
RECORDS = [
    (1, 1, "Márcia Souza Lima", "1980-05-05", "Recife", "2019-01-01"),
    # Different city, plus: case, accent and spacing changes; deletion; substitution; transposition.
    (1, 2, "MARCIA  SOUZA LIMA\t", "1980-05-05", "Natal", "2019-01-02"),
    (1, 3, "Márcia Soza Lima", "1980-05-05", "Belém", "2019-01-03"),
    (1, 4, "Márcia Sousa Lima", "1980-05-05", "Manaus", "2019-01-04"),
    (1, 5, "Márica Souza Lima", "1980-05-05", None, "2018-06-01"),
    # An added surname in a different city, and a replaced surname in the same city.
    (1, 6, "Márcia Souza Lima Prado", "1980-05-05", "Olinda", "2019-01-06"),
    (1, 7, "Márcia Souza Reis", "1980-05-05", "Recife", "2019-01-07"),
    # Non-matches: the same name with a different birth date and city, then two siblings and an
    # unrelated person who share the birth date.
    (8, 8, "Márcia Souza Lima", "1991-01-01", "Santos", "2019-01-08"),
    (9, 9, "Helena Souza Lima", "1980-05-05", "Recife", "2019-01-09"),
    (21, 21, "Márcio Souza Lima", "1980-05-05", "Recife", "2019-01-21"),
    (10, 10, "Márcia Souza Teles", "1980-05-05", "Santos", "2019-01-10"),
    # Placeholder values do not count as evidence of a match.
    (11, 11, "João Alves", "1900-01-01", "Recife", "2019-01-11"),
    (12, 12, "João Alves", "1900-01-01", "Natal", "2019-01-12"),
    (13, 13, "Não Informado", "1975-01-01", "Recife", "2019-01-13"),
    (14, 14, "não informado", "1975-01-01", "Recife", "2019-01-13"),
    (15, 15, " ", "1975-01-01", "Recife", "2019-01-13"),
    # Only an earlier version of customer 16 matches customer 17.
    (16, 16, "Rita Campos", "1960-02-02", "Natal", "2019-01-16"),
    (16, 16, "Rita Nogueira", "1960-02-02", "Belém", "2019-01-16"),
    (16, 17, "Rita Campos", "1960-02-02", "Santos", "2019-01-17"),
    # Long names are compared without truncation.
    (18, 18, LONG_NAME + "Bragança Bourbon", "1970-03-03", "Natal", "2019-01-18"),
    (18, 19, LONG_NAME + "Bragana Bourbon", "1970-03-03", "Belém", "2019-01-19"),
    (20, 20, LONG_NAME + "Habsburgo Lorena", "1970-03-03", "Santos", "2019-01-20"),
    (22, 22, "Ivo " + "ab" * 20_000 + "cd", "1971-03-03", "Natal", "2019-01-22"),
    (22, 23, "Ivo " + "ab" * 20_000 + "dc", "1971-03-03", "Belém", "2019-01-23"),
    # Distinct people who share a name and city, or a surname and the placeholder birth date.
    (24, 24, "Maria Silva", "1950-04-04", "São Paulo", "2019-01-24"),
    (25, 25, "Maria Silva", "2001-08-08", "São Paulo", "2019-01-25"),
    (26, 26, "Maria Silva", "1900-01-01", "São Paulo", "2019-01-26"),
    (27, 27, "Carlos Santos", "1900-01-01", "Natal", "2019-01-27"),
    (28, 28, "Beatriz Rocha Santos", "1900-01-01", "Natal", "2019-01-27"),
    # Short and single-word names can match, but name particles such as "dos" do not count.
    (29, 29, "Ana Reis", "1985-06-06", "Natal", "2019-01-29"),
    (29, 30, "Ana Melo", "1985-06-06", "Natal", "2019-01-29"),
    (31, 31, "Iracema", "1986-06-06", "Natal", "2019-01-31"),
    (31, 32, "Irasema", "1986-06-06", "Belém", "2019-02-01"),
    (33, 33, "Rui dos Anjos", "1987-06-06", "Natal", "2019-02-02"),
    (34, 34, "Eva dos Prazeres", "1987-06-06", "Natal", "2019-02-02"),
    # A record with a placeholder birth date matches on name and city if that is unambiguous.
    (35, 35, "Otávio Paz", "1988-06-06", "Natal", "2019-02-03"),
    (35, 36, "Otavio Paz", "1900-01-01", "Natal", "2019-02-04"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    lineage = ("a.csv", "2024-01-01")
    return write_tables(
        tmp_path_factory.mktemp("people"),
        bronze_clientes=[
            (
                id,
                name,
                "F",
                birth_date,
                city,
                "PE",
                signup,
                "a.csv",
                f"2024-01-01 00:{minute:02d}",
            )
            for minute, (_, id, name, birth_date, city, signup) in enumerate(RECORDS, 1)
        ],
        bronze_vendas=[
            (id, id, "2024-01-01", "Chá", 1, f"{id}.00", *lineage)
            for id in (1, 3, 8, 99)
        ],
        bronze_suporte=[
            (id, id, "Chat", "Troca", 10 * id, None, *lineage) for id in (2, 4)
        ],
    )


def test_records_are_grouped_by_person(spark, data_dir):
    crosswalk = jobs.fuzzy_customer_crosswalk(spark, data_dir).select(
        "person_id", "id_cliente"
    )
    assert collect_sorted_rows(crosswalk) == sorted({record[:2] for record in RECORDS})


def test_merge_keeps_latest_record_and_aggregates_facts_per_person(
    spread_spark, data_dir
):
    people = collect_sorted_rows(jobs.fuzzy_customer_merge(spread_spark, data_dir))
    assert [person[0] for person in people] == sorted({record[0] for record in RECORDS})
    record = (
        "Márcia Souza Reis",
        "F",
        date(1980, 5, 5),
        "Recife",
        "PE",
        date(2018, 6, 1),
    )
    assert people[0] == (1, 7, *record, 2, Decimal("4.00"), 2.0, 2, 30.0, 0.0)


def differ_by_a_typo(left, right):
    """Return whether two tokenized names differ by a typo in exactly one token.

    The differing tokens must be equal after deleting at most one character from each. The last
    character of the first name is never deleted.
    """
    differences = [(i, a, b) for i, (a, b) in enumerate(zip(left, right)) if a != b]
    if len(differences) != 1:
        return False
    position, *tokens = differences[0]
    left_variants, right_variants = (
        {
            token,
            *(token[:i] + token[i + 1 :] for i in range(len(token) - (position == 0))),
        }
        for token in tokens
    )
    return bool(left_variants & right_variants)


def test_fuzzy_links_match_brute_force_comparison(spread_spark):
    rng = random.Random(9)
    names = [
        ["".join(rng.choices("AB", k=rng.randint(1, 4))) for _ in "12"]
        for _ in range(120)
    ]
    rows = [
        (id, " ".join(name), None, "1980-01-01", None, None, f"{2000 + id}-01-01")
        for id, name in enumerate(names)
    ]
    links = defaultdict(set)
    for node, link in collect_sorted_rows(
        fuzzy_links(make_dataframe(spread_spark, rows, **CLIENTES.columns))
    ):
        links[node].add(link)

    pairs = list(combinations(range(len(names)), 2))
    expected = [
        (a, b)
        for a, b in pairs
        if "".join(names[a]) == "".join(names[b])
        or differ_by_a_typo(names[a], names[b])
    ]
    assert len(expected) > 100
    assert [(a, b) for a, b in pairs if links[a] & links[b]] == expected


def test_merge_preserves_customer_sales_and_ticket_totals(spark):
    data_dir = sample_dir("sf0.01")
    people = jobs.fuzzy_customer_merge(spark, data_dir).toArrow().to_pydict()
    columns = ("merged_ids", "qtd_vendas", "receita_total", "qtd_chamados")
    assert [tuple(sum(people[name]) for name in columns)] == query_clean_data(
        data_dir,
        """SELECT (SELECT count(*) FROM clientes), count(*), sum(valor_total),
               (SELECT count(*) FROM suporte) FROM vendas""",
    )
    assert (
        0.9 * sum(people["merged_ids"])
        < len(people["person_id"])
        < sum(people["merged_ids"])
    )


def test_precision_and_recall_with_common_names(spark, tmp_path):
    rng = random.Random(3)
    first_names = "Ana Maria José João Luiz Rita Paulo Carlos".split()
    surnames = "Silva Santos Souza Lima Costa Reis".split()
    cities = ["São Paulo"] * 6 + ["Recife", "Natal", "Belém", "Santos"]

    def random_date(start_year, num_years):
        return date(start_year, 1, 1) + timedelta(rng.randrange(365 * num_years))

    people = [
        (
            [rng.choice(first_names), *rng.sample(surnames, 2)],
            random_date(1940, 60),
            rng.choice(cities),
        )
        for _ in range(3000)
    ]
    for (first, middle, last), birth_date, city in people[:300]:
        typo_variant = (
            [first, middle[:1] + middle[2:], last],
            birth_date,
            rng.choice(cities),
        )
        surname_variant = [first, middle, rng.choice(surnames)], birth_date, city
        people.append(rng.choice([typo_variant, surname_variant]))
    rows = [
        (
            id,
            " ".join(name),
            "F",
            birth_date,
            city,
            "SP",
            random_date(2018, 6),
            "a.csv",
            "2024-01-01",
        )
        for id, (name, birth_date, city) in enumerate(people)
    ]
    crosswalk = jobs.fuzzy_customer_crosswalk(
        spark, write_tables(tmp_path, bronze_clientes=rows)
    )

    ids_by_person = defaultdict(list)
    for person_id, customer_id in collect_sorted_rows(
        crosswalk.select("person_id", "id_cliente")
    ):
        ids_by_person[person_id].append(customer_id)
    predicted_pairs = {
        pair for ids in ids_by_person.values() for pair in combinations(ids, 2)
    }
    true_pairs = {(id, 3000 + id) for id in range(300)}
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.99 * len(true_pairs)
