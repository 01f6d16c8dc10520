"""Graph analytics and machine learning models for student records."""
