WITH claims AS ${merge_claim_changes}, invoices AS ${upsert_invoice_feed}
SELECT * FROM ${reconcile_claims}
