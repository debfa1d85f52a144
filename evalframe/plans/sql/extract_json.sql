SELECT * FROM ${payloads}
