WITH held AS {held_terminals} SELECT * FROM {versions_of_held}
