SELECT * EXCLUDE (judge, reply_schema) FROM ${validated_replies}
