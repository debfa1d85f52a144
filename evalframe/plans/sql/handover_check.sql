SELECT * FROM ${handover_states}
