-- The prescriber, month and channel combinations with both a call and a change.
SELECT hcp_id, month, channel, trx_change
FROM monthly_trx_change
JOIN called_months USING (hcp_id, month)
WHERE trx_change IS NOT NULL
