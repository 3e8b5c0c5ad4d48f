-- uses: rule_findings
SELECT status, count(*) AS rule_count, sum(affected)::BIGINT AS affected, list(rule_id ORDER BY rule_id) AS rule_ids
FROM rule_findings
GROUP BY status
