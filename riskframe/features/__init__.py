"""The feature table: six history tables rolled up to one wide row per applicant."""
