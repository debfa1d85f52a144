SELECT * FROM ${entries}
