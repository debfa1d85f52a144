SELECT * EXCLUDE (answered) FROM ${triaged_cases} WHERE answered
