"""Column expressions shared by the operators: text folding and calendar math."""
