-- Staged billing accounts: id and uuid renamed, the rest passed through.
SELECT id AS billing_account_id, company_name, external_billing_account_id, seat_quantity,
       subscription_type, uuid AS billing_account_uuid, requires_consent, subscription_id, plan_id,
       status_updated_at, status, created_at, updated_at, is_internal, scheduled_cancellation_date,
       raw_recording_allowed
FROM billing_accounts
