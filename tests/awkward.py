"""Small edge-case input tables with many ties, nulls, boundary values and skewed keys.

All names and malformed text are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

from tests.support import write_tables

_INT_MAX, _BIGINT_MAX = 2**31 - 1, 2**63 - 1

_LOAD_TIMES = (
    "1969-12-31 23:59:59.999999",
    # This local time falls in a daylight saving gap in São Paulo.
    "2018-11-04 00:30:00",
    "2023-12-31 23:59:59.999999",
    "2024-02-29 01:00:00",
    "2024-02-29 22:00:00",
    "2024-09-30 23:59:59.999999",
    "2024-10-01 00:00:00",
    "2090-01-01 12:00:00",
)
_DAYS = (
    "1582-10-10",
    "1970-01-01",
    "2018-11-04",
    "2023-02-28",
    "2023-10-15",
    "2023-12-31",
    "2024-01-29",
    "2024-01-30",
    "2024-02-28",
    "2024-02-29",
    "2024-06-30",
    "2024-09-30",
    "2024-10-01",
    "2024-12-31",
    "9999-12-31",
)
_BIRTHS = ("1900-01-01", "1990-02-28", "2000-02-29", "1985-10-01", "2068-01-01")
_NAMES = (
    "Ana Lima",
    " ana  lima ",
    "ANA LIMA\t",
    "Não  informado",
    "",
    "  ",
    "José",
    "Zé" * 900,
)
_PRODUCTS = (
    "Café",
    " Café ",
    "CAFÉ",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "Café\N{NO-BREAK SPACE}",
    "",
    " ",
    "Cabo 1,5 m",
    "Cabo  1,5\tm",
    # These two sort in the opposite order in UTF-16.
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{TEACUP WITHOUT HANDLE}",
    "d'Água \\ " + "x" * 3000,
)

_SALE_HEADER = "id_venda,id_cliente,data_venda,produto,quantidade,valor_total"
_TICKET_HEADER = (
    "id_interacao,id_cliente,canal,tipo_problema,tempo_resolucao,satisfacao_cliente"
)
_CUSTOMER_HEADER = "id_cliente,nome,sexo,data_nascimento,cidade,estado,data_cadastro"
_SALE = "900,1,2025-01-02,Café,1,10.00"

LANDING_FILES = {
    "vendas_plain.csv": f"{_SALE_HEADER}\n{_SALE}\n{_SALE}\n5,2,2025-01-03, Café ,2,7.5",
    "vendas_plain (1).csv": f"{_SALE_HEADER}\n{_SALE}\n{_SALE}\n5,2,2025-01-03, Café ,2,7.5",
    "vendas_values.csv": "\n".join(
        [
            _SALE_HEADER,
            "+7,007, 2025-01-05 ,Café, 3 , 1.005 ",
            "12.5,n/d,31/12/2024,Café,2147483648,R$ 10.50",
            '99999999999999999999,-1,2025-02-30,"Cabo 1,5 m",-2147483648,"10,50"',
            "9223372036854775807,1,2024-02-29,,1,99999999.995",
            '901,1,2023-02-29,"",  ,99999999.994',
            "902,1\t,2025-13-01,Café,+,-1.005",
            "903,1,2025-01-01,Café,1,.5",
            "904,1,2025-01-01,Café,1,100000000",
        ]
    ),
    "vendas_ragged.csv": f"\n  \n{_SALE_HEADER}\n905,1\n\n{_SALE},extra\n,,,,,\n\t\n{_SALE_HEADER}",
    "vendas_windows.csv": f"\N{BYTE ORDER MARK}{_SALE_HEADER}\r\n\r\n906,77,2025-01-02,Chá,1,3\r\n",
    "vendas_reordered.csv": (
        "valor_total,lote,,produto,id_cliente,id_venda,quantidade,data_venda\n"
        "4.20,L1,x,Café,2,907,1,2025-01-02\n"
    ),
    "vendas_lacking.csv": "id_venda, id_cliente,Produto\n908,1,Café\n",
    "vendas_semicolons.csv": f"{_SALE_HEADER}\n{_SALE}\n".replace(",", ";"),
    "vendas 100%25 a+b [ação]{1}#?.csv": f"{_SALE_HEADER}\n909,1,2025-01-02,Café,1,1.00\n",
    "vendas_header_only.csv": _SALE_HEADER,
    "vendas_empty.csv": "",
    "vendas_blank.csv": " \n\r\n",
    "vendas_other.txt": f"{_SALE_HEADER}\n{_SALE}\n",
    "vendas_other.CSV": f"{_SALE_HEADER}\n{_SALE}\n",
    "Vendas_other.csv": f"{_SALE_HEADER}\n{_SALE}\n",
    "clientes.csv": "\n".join(
        ",".join(f'"{field}"' for field in line.split(","))
        for line in [
            _CUSTOMER_HEADER,
            "77, Nova Cliente ,F,1999-09-09,,SP,2025-01-01",
            "2,,M,1980-01-01,Natal,RN,2020-01-01",
        ]
    ),
    "suporte_1.csv": f"{_TICKET_HEADER}\n3,77,Chat,Entrega,-61,9\n950,1,,Troca,,n/d\n",
    "leiame.txt": "nada a carregar",
}
REWRITES = {
    "vendas_plain.csv": f"{_SALE_HEADER}\n{_SALE}\n910,1,2025-04-01,Café,1,2.00\n",
    "vendas_plain (1).csv": f"{_SALE_HEADER}\n911,1,2025-04-01,Café,1,2.00\n",
    "vendas_new.csv": f"{_SALE_HEADER}\n{_SALE}\n",
    "vendas_empty.csv": f"{_SALE_HEADER}\n{_SALE}\n",
    "suporte_1.csv": "",
}


def write_awkward_tables(folder: Path, seed: int = 11) -> str:
    rng = random.Random(seed)

    def nullable_choice(*values: object) -> object:
        return None if rng.random() < 0.06 else rng.choice(values)

    def generate_skewed_id(count: int) -> object:
        """Return a random id, skewed so that about a third of the rows get id 1."""
        if rng.random() < 1 / 3:
            return 1
        return nullable_choice(*range(-1, count), _BIGINT_MAX, -_BIGINT_MAX - 1)

    def generate_rows(count: int, make_record: Callable[[], tuple]) -> list[tuple]:
        files = ("a.csv", "B.csv", "é.csv")
        rows = [
            (*make_record(), rng.choice(files), rng.choice(_LOAD_TIMES))
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 5)

    def make_customer() -> tuple:
        return (
            generate_skewed_id(70),
            nullable_choice(*_NAMES, *(f"Cliente {number}" for number in range(12))),
            nullable_choice("F", " F", "M", ""),
            nullable_choice(*_BIRTHS),
            nullable_choice("Recife", "Recife ", "recife", "Belém", " "),
            nullable_choice("PE", " PE", "pe", ""),
            nullable_choice(*_DAYS),
        )

    def make_sale() -> tuple:
        return (
            generate_skewed_id(1200),
            generate_skewed_id(80),
            nullable_choice(*_DAYS),
            nullable_choice(*_PRODUCTS),
            nullable_choice(1, 1, 1, 2, 2, 3, 0, -1, _INT_MAX),
            nullable_choice(
                "10.00",
                "10.00",
                "10.00",
                "20.00",
                "0.01",
                "0.05",
                "99999999.99",
                "0",
                "-5",
            ),
        )

    def make_ticket() -> tuple:
        return (
            generate_skewed_id(300),
            generate_skewed_id(80),
            nullable_choice("Chat", " Chat", "chat", ""),
            nullable_choice("Entrega", "Entrega ", "Troca", " "),
            nullable_choice(
                0,
                1,
                59,
                60,
                135,
                -1,
                -61,
                65_535,
                65_536,
                99_999,
                _INT_MAX,
                -_INT_MAX - 1,
            ),
            nullable_choice(1, 2, 3, 4, 5, 0, 9, None, -_INT_MAX - 1),
        )

    arrival_times = ("2025-02-28 23:59:59", "2025-03-01 00:00:00")
    return write_tables(
        folder,
        bronze_clientes=generate_rows(250, make_customer),
        bronze_vendas=generate_rows(4000, make_sale),
        bronze_suporte=generate_rows(500, make_ticket),
        landing_files=[
            (name, arrival_times[i % 2], text)
            for i, (name, text) in enumerate(LANDING_FILES.items())
        ],
        landing_rewrites=[
            (name, "2025-04-01 08:00:00", text) for name, text in REWRITES.items()
        ],
    )
