"""Models of learners and tasks, fitted to the stored attempts."""
