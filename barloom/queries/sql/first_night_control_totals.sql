-- uses: updates_before_2025 as bar_updates, merged_control_totals
SELECT * FROM merged_control_totals
