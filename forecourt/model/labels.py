"""Labels used in published tables. Reports and dashboards filter on these values, so they must not change."""

# Placeholders for unmapped values.
UNMAPPED_PRODUCT = "NAO_MAPEADO"
UNMAPPED_FAMILY = "NAO_MAPEADA"
UNCLASSIFIED_GROUP = "NAO CLASSIFICADO"

# Brands with a special meaning.
UNKNOWN_BRAND = "NAO INFORMADA"
UNBRANDED = "BANDEIRA BRANCA"

# Concentration bands.
LOW_CONCENTRATION = "BAIXA_CONCENTRACAO"
MODERATE_CONCENTRATION = "CONCENTRACAO_MODERADA"
HIGH_CONCENTRATION = "ALTA_CONCENTRACAO"

# Volume reconciliation statuses.
NOT_COMPARABLE = "SEM_BASE_COMPARAVEL"
INCOMPLETE_PERIOD = "PERIODO_INCOMPLETO"
COMPATIBLE = "COMPATIVEL"
DIVERGENT = "DIVERGENCIA_DE_ESCOPO"
