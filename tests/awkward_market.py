"""A small market data set covering edge cases: ties, duplicates, nulls and malformed values.

All names, tax ids and corrupted values are synthetic.
"""

import random
from datetime import datetime
from pathlib import Path

from tests.helpers import write_raw_tables

STATES = ["AA"] * 6 + ["BB"] * 4 + [" aa", "cc", "NA", "N/A", "", None, "AA\n"]
PLACES = ["São João"] * 4 + [
    "SAO JOAO ",
    "Pôrto D'Água",
    "PORTO D AGUA",
    "Ñandu",
    "SAO JOA",
    "Sa\u0303o Joa\u0303o",
    "",
    None,
]
TAX_IDS = [f"00.000.00{n}/0001-0{n}" for n in range(8)] + [
    "00000001000101",
    "123",
    "ISENTO",
    "",
    None,
]
BRANDS = [
    "ALFA",
    "alfa",
    " Beta",
    "BANDEIRA BRANCA",
    "Bandeira Branca",
    "Não Informada",
    "",
    " ",
    None,
]
PRICES = ["5,49", "5,499", "5,50", "4,10", "6,005", "5.49", " 5,0005 "] * 4 + [
    "5.499",
    "54,90",
    "0",
    "-1,0",
    "n/d",
    "",
    None,
]
VOLUMES = ["100", "100", "1.250,5", "1250.5", "12E2", "0,0005", "300", "50"] * 3 + [
    "-100",
    "-1.250,5",
    "0",
    "1,2.3",
    "",
    None,
]
SELLERS = [
    "Alfa S.A.",
    "ALFA S/A",
    "Alfa SA",
    "Béta",
    "beta ",
    "Gama",
    "Delta",
    "Épsilon",
    "Zeta",
    "Eta",
    "--",
    "",
    None,
]
CODES = ["1000001"] * 3 + [
    "1000001.0",
    "1000002",
    "1000005",
    "0000007",
    "100001",
    " 1000001",
    None,
]
INVALID_DATES = [
    "31/04/2023",
    "3/1/2022",
    "2023-02-29",
    "01/01/0000",
    "02/01/2023 10:00",
    "31/12/2021",
    "2025-01-01",
    "",
    None,
]

PRODUCT_RULES = [
    ("PRECOS", "gasolina", "GASOLINA_C", "Leves", "GASOLINAS", " Bomba ", "Sim"),
    ("Preços", "GASOLINA ADITIVADA", "GASOLINA_C", None, "GASOLINAS", "", "s"),
    ("PRECOS", "Etanol", "ETANOL_HIDRATADO", "LEVES", "ALCOOIS", "bomba", "1"),
    ("PRECOS", "ETANOL", "ETANOL_HIDRATADO", "LEVES", "ALCOOIS", "bomba", None),
    ("PRECOS", "DIESEL", "DIESEL", "MEDIOS", None, None, "yes"),
    ("PRECOS", None, None, None, None, None, "true"),
    (
        "VENDAS_MUNICIPAIS",
        "GASOLINA C",
        "GASOLINA_C",
        "LEVES",
        "GASOLINAS",
        "cidade",
        "true",
    ),
    (
        "VENDAS_MUNICIPAIS",
        "ETANOL HIDRATADO",
        "ETANOL_HIDRATADO",
        "LEVES",
        "ALCOOIS",
        "cidade",
        "false",
    ),
    (
        "LOGISTICA_MERCADO",
        "GASOLINA C COMUM",
        "GASOLINA_C",
        "LEVES",
        "GASOLINAS",
        "atacado",
        "TRUE",
    ),
    (
        "LOGISTICA_MERCADO",
        "Álcool",
        "ETANOL_HIDRATADO",
        "LEVES",
        "ALCOOIS",
        "atacado",
        "true",
    ),
    ("LOGISTICA_MERCADO", "PREMIUM", "PREMIUM", "LEVES", "GASOLINAS", "atacado", "n"),
    (
        "LOGISTICA_MERCADO",
        "OUTRO",
        "nao_mapeado",
        "LEVES",
        "GASOLINAS",
        "atacado",
        "true",
    ),
]
SELLER_RULES = [
    ("Alfa S.A.", "Alfa", "Veltrana", "Ata 1", "2022-01-01", "01/03/2023"),
    ("ALFA S A", "Alfa", "Quirambo", "Ata 2", "2023-03-01", None),
    ("ALFA S A", "Alfa", None, "Ata 3", "2023-03-01", "em aberto"),
    ("ALFA SA", " Alfa", "Tazulia", None, None, None),
    ("BETA", None, "Ombrizé ", "Ata 4", None, "2023-06-15"),
    ("GAMA", "Béta", "ombrizé", "", "2023-12-02", None),
    (" - ", "Nobody", "Veltrana", "Ata 5", None, None),
]
BATCHES = {
    "b9": datetime(2024, 1, 1, 23, 59),
    "b2": datetime(2024, 6, 1, 0, 1),
    "b3": datetime(2024, 6, 1, 0, 1),
    "half": datetime(2024, 9, 1),
}


def write_edge_case_market(folder: Path, seed: int = 1) -> str:
    """Write the raw tables to ``folder`` and return its path."""
    pick = random.Random(seed).choice

    def make_date() -> str | None:
        year = pick([2022, 2023, 2023, 2024])
        month = pick([1, 1, 2, 6, 7, 12])
        day = pick([1, 2, 9, 16, 28])
        return pick(
            [f"{day:02}/{month:02}/{year}"] * 8
            + [f" {year}-{month:02}-{day:02}", pick(INVALID_DATES)]
        )

    def make_price_row() -> dict:
        return {
            "estado_sigla": pick(STATES),
            "municipio": pick(PLACES),
            "revenda": pick(["Posto 1", " posto 1", "\U0001f697", "\uffee", None]),
            "cnpj_da_revenda": pick(TAX_IDS),
            "nome_da_rua": pick(["Rua A ", "", None]),
            "numero_rua": pick(["1", None]),
            "produto": pick(
                [
                    "GASOLINA",
                    "Gasolina Aditivada",
                    "ETANOL",
                    " etanol",
                    "DIESEL",
                    "GNV",
                    None,
                ]
            ),
            "data_da_coleta": make_date(),
            "valor_de_venda": pick(PRICES),
            "unidade_de_medida": pick(["R$ / litro", "\t", None]),
            "bandeira": pick(BRANDS),
            "arquivo_origem": pick(["a.csv", "b.csv", "B.csv"]),
            "data_ingestao": pick(
                [
                    datetime(2023, 1, 1),
                    datetime(2023, 6, 30, 23, 59),
                    datetime(2024, 7, 1),
                ]
            ),
        }

    def make_declaration_row() -> dict:
        period = f"{pick([2022, 2023, 2023, 2023, 2024, 2025])}/{pick(range(1, 13)):02}"
        return {
            "periodo": pick([period] * 20 + ["2023/13", "2023-01", "0000/01", None]),
            "uf_destino": pick(STATES),
            "produto": pick(
                [
                    "Gasolina C Comum",
                    "alcool",
                    "ÁLCOOL",
                    "Premium",
                    "Etanol Hidratado Comum",
                    "Outro",
                    None,
                ]
            ),
            "vendedor": pick(SELLERS),
            "qtd_produto_liquido": pick(VOLUMES),
            "arquivo_origem": pick(["a.csv", "b.csv"]),
        }

    def make_sales_row() -> dict:
        return {
            "ano": pick(
                [
                    "2022",
                    "2023",
                    " 2023",
                    "+02024",
                    "2024",
                    "2021",
                    "22/23",
                    "99999999999",
                    None,
                ]
            ),
            "grande_regiao": pick(["Região Sul", "norte", " ", None]),
            "uf": pick(STATES),
            "produto": pick([None, None, None, "", "Gasolina C", "Querosene"]),
            "codigo_ibge": (code := pick(CODES)),
            "municipio": {"1000002": "Pôrto D'Água", "0000007": pick(["", None])}.get(
                code, "São João"
            ),
            "vendas": pick(VOLUMES),
            "arquivo_origem": pick(["a.csv", "b.csv"]),
        }

    def make_registry_row() -> dict:
        return {
            "cnpj": pick(TAX_IDS),
            "razaosocial": pick(["Posto Um", "Posto Um", " ", None]),
            "endereco": pick([f"Rua {n}" for n in range(12)] + ["rua-1", "--", None]),
            "uf": pick(STATES),
            "municipio": pick(PLACES),
            "bandeira": pick(BRANDS),
            "datapublicacao": make_date(),
            "datavinculacao": make_date(),
            "lote_id": (batch := pick(list(BATCHES))),
            "data_ingestao": BATCHES[batch],
        }

    def generate_with_duplicates(make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return (
            rows
            + [pick(rows) for _ in range(count // 10)]
            + [rows[0]] * (count // 3)
            + [{}]
        )

    product_columns = (
        "fonte",
        "produto_origem_normalizado",
        "produto_analitico",
        "familia",
    )
    product_columns += (
        "grupo_reconciliacao_municipal",
        "compatibilidade_analitica",
        "usar_analise_principal",
    )
    seller_columns = (
        "vendedor_chave",
        "empresa_canonica",
        "grupo_economico",
        "fonte_classificacao",
    )
    seller_columns += ("vigencia_inicio", "vigencia_fim")
    committed = {batch: time for batch, time in BATCHES.items() if batch != "half"} | {
        "rowless": datetime(2024, 3, 1)
    }
    return write_raw_tables(
        folder,
        price_survey=generate_with_duplicates(make_price_row, 3000),
        seller_volumes=generate_with_duplicates(make_declaration_row, 2000),
        municipal_gasoline=generate_with_duplicates(make_sales_row, 90),
        municipal_ethanol=generate_with_duplicates(make_sales_row, 60),
        outlet_registry=generate_with_duplicates(make_registry_row, 70),
        product_map=[
            dict(zip(product_columns, rule, strict=True)) for rule in PRODUCT_RULES
        ],
        seller_map=[
            dict(zip(seller_columns, rule, strict=True)) for rule in SELLER_RULES
        ],
        load_log=[
            {
                "lote_id": batch,
                "tabela": table,
                "fonte": table,
                "data_ingestao": time,
                "raw_root": "/raw",
            }
            for batch, time in committed.items()
            for table in ("outlet_registry", "price_survey")
        ],
    )
