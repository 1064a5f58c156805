SELECT user_id,
       COLUMNS(* EXCLUDE (user_id, churn_30d)) / if(
           min(COLUMNS(* EXCLUDE (user_id, churn_30d))) OVER ()
               = max(COLUMNS(* EXCLUDE (user_id, churn_30d))) OVER (),
           1,
           stddev_pop(COLUMNS(* EXCLUDE (user_id, churn_30d))) OVER ()
       ) AS "\0"
FROM $churn_features
