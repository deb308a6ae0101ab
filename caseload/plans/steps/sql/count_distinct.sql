SELECT count(nu_notific) AS non_null, count(DISTINCT nu_notific) AS distinct_values FROM notifications
