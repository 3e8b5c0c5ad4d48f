-- uses: rule_findings
SELECT * FROM rule_findings WHERE regexp_matches(rule_id, '^(PARTICIPACAO|MERCADO_MUNICIPIO|RECONCILIACAO)')
