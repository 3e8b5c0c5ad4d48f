"""Test the batch jobs from input files to audited tables. All file contents are synthetic."""

import json
import re
from datetime import date
from pathlib import Path

import pytest
from forecourt.sources import feeds
from forecourt.sources.namespace import Namespace
from tests.awkward_zone import make_expected_file
from tests.helpers import values

PRICE_HEADER = "Estado - Sigla;Municipio;Revenda;CNPJ da Revenda;Produto;Data da Coleta;Valor de Venda;Unidade de Medida"
FIRST_PRICES = "raw/d1/precos/extraidos/2023/[a] 100%.csv"
SECOND_PRICES = "raw/d1/precos/extraidos/b.CSV"
DECLARATIONS = "raw/d1/logistica/extraidos/declarado.csv"

FILES = {
    FIRST_PRICES: f'\ufeff{PRICE_HEADER}\r\nAA; SAO JOAO ;"Um; ""1""";007;ETANOL;02/01/2023;4,10;L\r\n;;;;;;;\r\n',
    SECOND_PRICES: f"Bandeira;{PRICE_HEADER}\nAlfa;AA;São João;Dois;008;ETANOL;2024-01-02;4,30;L\n",
    DECLARATIONS: "Período;UF Destino;Produto;Vendedor;Qtd Produto Líquido\n2023/01;AA;Álcool;Açúcar S/A;1.000,5\n",
    "raw/d1/vendas/gasolina.csv": "ANO;UF;CÓDIGO IBGE;MUNICÍPIO;VENDAS\n2023;AA;1000001.0;São João;10\n",
    "raw/d1/vendas/etanol.csv": "ANO;UF;CÓDIGO IBGE;MUNICÍPIO;VENDAS;;a.`b\n2024;AA;1000001;São João;20;x;y\n",
    "raw/d1/cadastro/revendas.csv": "CNPJ;UF;uf;;a.b\n00000000000007;AA;second;nameless\n",
    "config/product_map.csv": ";".join(feeds.PRODUCT_MAP.required)
    + "\nPRECOS;ETANOL;E;F;G;;s\nLOGISTICA_MERCADO;ALCOOL;E;F;G;;s\n",
    "config/seller_map.csv": ";".join(feeds.SELLER_MAP.required)
    + "\nACUCAR S A;Açúcar;Doce;Ata 1\n",
    "config/column_dictionary.csv": "tabela;coluna;descricao\ndim_state;state;Sigla\n",
}

EXPECTED_PLAIN_FILES = [
    make_expected_file("d1/vendas/gasolina.csv", "vendas_gasolina"),
    make_expected_file("d1/vendas/etanol.csv", "vendas_etanol"),
    make_expected_file("d1/cadastro/revendas.csv", "cadastro"),
    make_expected_file(DECLARATIONS.removeprefix("raw/"), "logistica"),
]


def write_input_files(
    root: Path, overrides: dict[str, str | None] | None = None
) -> tuple[Path, Path]:
    """Write ``FILES`` with ``overrides`` applied (None omits a file). Return the delivery and config directories."""
    for relative_path, content in (FILES | (overrides or {})).items():
        if content is not None:
            (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
            (root / relative_path).write_bytes(
                content.encode("latin-1" if relative_path == DECLARATIONS else "utf-8")
            )
    return root / "raw/d1", root / "config"


def get_file_mtimes(namespace: Namespace, pattern: str = "*") -> dict[Path, int]:
    root = Path(namespace.location.removeprefix("file://"))
    return {
        path: path.stat().st_mtime_ns for path in root.glob(f"{pattern}/**/*.parquet")
    }


@pytest.fixture
def namespace(spark):
    return Namespace.in_scratch(spark, "test")


def test_feed_contracts_accept_aliases_and_missing_optional_columns(spark):
    feed = feeds.Feed(
        "t", "t", "t", required=("a",), optional=("b",), aliases={"a": ("old_a",)}
    )
    assert feed.apply_contract(spark.sql("SELECT 'x' AS old_a")).select(
        "a", "b"
    ).collect() == [("x", None)]
    with pytest.raises(feeds.MissingColumnError):
        feed.apply_contract(spark.sql("SELECT 'x' AS b"))
