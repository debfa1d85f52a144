SELECT * FROM ${archived_cases}
