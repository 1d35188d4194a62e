-- Staged users: lower-case names, month-first text parsed, ten-bucket account key.
SELECT ID AS user_id, UID AS uid, FIRST_NAME AS first_name, LAST_NAME AS last_name, EMAIL AS email,
       MOBILE AS mobile, STATUS AS status,
       CREATED_AT AS raw_created_at, strptime(CREATED_AT, '%m/%d/%Y %H:%M:%S') AS created_at,
       UPDATED_AT AS raw_updated_at, strptime(UPDATED_AT, '%m/%d/%Y %H:%M:%S') AS updated_at,
       ROLE AS role, INVITED_BY AS invited_by, BILLING_ACCOUNT_ID AS billing_account_id,
       MARKETING_COMMUNICATION AS marketing_communication, IS_DEMO_BOOKED AS is_demo_booked,
       SIGNUP_TYPE AS signup_type, IS_MIC_AVAILABLE AS is_mic_available, STEPS AS steps, UUID AS uuid,
       TRAINING_PERMISSION_VIDEO AS training_permission_video, TERMS_AND_CONDITION AS terms_and_condition,
       IS_INVITE_FLOW AS is_invite_flow, BILLING_ACCOUNT_ID % 10 AS billing_account_id_dummy
FROM users
