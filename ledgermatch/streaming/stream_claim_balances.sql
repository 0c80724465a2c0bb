WITH invoices AS ${upsert_invoice_feed}
SELECT * FROM ${claim_balances}
