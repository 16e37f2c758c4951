"""Job definitions and their execution across the Bronze, Silver and Gold layers."""
