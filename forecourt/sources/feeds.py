"""File locations and schema contracts for the seven delimited feeds."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

# The lineage columns of raw tables.
SOURCE_FILE = "arquivo_origem"
FEED_NAME = "fonte_carga"
BATCH_ID = "lote_id"
LOADED_AT = "data_ingestao"
LINEAGE = (SOURCE_FILE, FEED_NAME, BATCH_ID, LOADED_AT)


class MissingColumnError(ValueError):
    """Raised when a feed is missing a required column."""


@dataclass(frozen=True)
class Feed:
    """The data contract for a feed.

    Unless explicit paths are given, a load reads the CSV files whose path starts with ``prefix``, under the raw
    directory or, for manually maintained feeds, the config directory. ``source`` is the expected prefix of the files'
    source names, ``lineage`` lists the minimum lineage columns in the raw table, and ``aliases`` maps each column to
    its accepted alternative names, in order of preference.
    """

    table: str
    name: str
    prefix: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)
    encoding: str = "UTF-8"
    hand_kept: bool = False
    source: str | None = None
    lineage: tuple[str, ...] = (SOURCE_FILE,)

    @property
    def columns(self) -> tuple[str, ...]:
        """The feed's required and optional columns."""
        return self.required + self.optional

    def resolve(
        self, source_columns: Iterable[str], origin: str | None = None
    ) -> dict[str, str | None]:
        """Map each feed column to its source column, or None if absent. Raise if a required column is missing."""
        available = set(source_columns)
        column_mapping = {
            column: next(
                (
                    name
                    for name in (column, *self.aliases.get(column, ()))
                    if name in available
                ),
                None,
            )
            for column in self.columns
        }
        if missing := [
            column for column in self.required if column_mapping[column] is None
        ]:
            raise MissingColumnError(
                f"{origin or self.table} lacks required columns: {', '.join(missing)}"
            )
        return column_mapping

    def apply_contract(self, df: DataFrame) -> DataFrame:
        """Resolve column aliases and add missing optional columns as nulls. Extra columns are preserved."""
        added_columns = {
            column: col(name) if name else lit(None).cast("string")
            for column, name in self.resolve(df.columns).items()
            if name != column
        }
        return df.withColumns(added_columns) if added_columns else df


# Column names are the publishers' headers after normalization.
_SALES_COLUMNS = {
    "required": ("ano", "uf", "codigo_ibge", "municipio", "vendas"),
    "optional": ("grande_regiao", "produto"),
}

PRICE_SURVEY = Feed(
    table="price_survey",
    name="pesquisa_precos",
    prefix="precos/extraidos/",
    required=(
        "estado_sigla",
        "municipio",
        "revenda",
        "cnpj_da_revenda",
        "produto",
        "data_da_coleta",
        "valor_de_venda",
        "unidade_de_medida",
    ),
    optional=("nome_da_rua", "numero_rua", "complemento", "bairro", "cep", "bandeira"),
    source="precos",
    lineage=(SOURCE_FILE, LOADED_AT),
)
SELLER_VOLUMES = Feed(
    table="seller_volumes",
    name="volumes_declarados",
    prefix="logistica/extraidos/",
    required=("periodo", "uf_destino", "produto", "vendedor", "qtd_produto_liquido"),
    encoding="ISO-8859-1",
    source="logistica",
    lineage=(SOURCE_FILE, LOADED_AT),
)
MUNICIPAL_GASOLINE = Feed(
    "municipal_gasoline",
    "vendas_gasolina",
    "vendas/gasolina",
    source="vendas_gasolina",
    **_SALES_COLUMNS,
)
MUNICIPAL_ETHANOL = Feed(
    "municipal_ethanol",
    "vendas_etanol",
    "vendas/etanol",
    source="vendas_etanol",
    **_SALES_COLUMNS,
)
OUTLET_REGISTRY = Feed(
    table="outlet_registry",
    name="cadastro_revendas",
    prefix="cadastro/",
    optional=(
        "codigoisimp",
        "autorizacao",
        "datapublicacao",
        "razaosocial",
        "cnpj",
        "endereco",
        "bairro",
        "cep",
        "uf",
        "municipio",
        "bandeira",
        "datavinculacao",
    ),
    source="cadastro",
    lineage=(SOURCE_FILE, BATCH_ID, LOADED_AT),
)
PRODUCT_MAP = Feed(
    table="product_map",
    name="regras_produto",
    prefix="product_map",
    required=(
        "fonte",
        "produto_origem_normalizado",
        "produto_analitico",
        "familia",
        "grupo_reconciliacao_municipal",
        "compatibilidade_analitica",
        "usar_analise_principal",
    ),
    optional=("observacao",),
    hand_kept=True,
)
SELLER_MAP = Feed(
    table="seller_map",
    name="regras_vendedor",
    prefix="seller_map",
    required=(
        "vendedor_chave",
        "empresa_canonica",
        "grupo_economico",
        "fonte_classificacao",
    ),
    optional=("vigencia_inicio", "vigencia_fim", "observacao"),
    hand_kept=True,
)

# In load order.
FEEDS = (
    PRICE_SURVEY,
    MUNICIPAL_GASOLINE,
    MUNICIPAL_ETHANOL,
    SELLER_VOLUMES,
    OUTLET_REGISTRY,
    PRODUCT_MAP,
    SELLER_MAP,
)

# Column documentation read by the data catalog. It is not part of any batch.
COLUMN_DICTIONARY = Feed(
    table="column_dictionary",
    name="dicionario",
    prefix="column_dictionary",
    required=("tabela", "coluna"),
    optional=("descricao", "dominio_esperado", "unidade", "origem_linhagem"),
    hand_kept=True,
)
