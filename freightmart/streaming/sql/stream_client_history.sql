SELECT * FROM ${client_history}
