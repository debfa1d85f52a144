SELECT judge, reply_schema, status, count(*) AS n_replies FROM ${validated_replies} GROUP BY ALL
