"""Main content extraction from web pages using a recurrent block labeller. `main_text` is the entry point."""
