SELECT * FROM {terminal_history}
