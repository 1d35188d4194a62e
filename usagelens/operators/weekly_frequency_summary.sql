-- Sum and mean over weeks of conversations per user.
SELECT coalesce(sum(weekly_conversation_count_per_user), 0.0) AS sum_conversations_per_user,
       avg(weekly_conversation_count_per_user) AS mean_conversations_per_user
FROM (
:sql(weekly_active_users)
)
