WITH claims AS ${load_claims_csv}, invoices AS ${load_invoices_csv}
SELECT claim_id, benefit_amount, total_transaction_value, variance, reconciliation_status FROM ${reconcile_claims}
