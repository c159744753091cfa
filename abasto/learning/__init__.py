"""Models trained with Spark MLlib on labelled chats and historical invoices."""
