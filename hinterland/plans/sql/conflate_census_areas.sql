-- uses: census_conflated
-- Areas present in all five topics and the age table.
SELECT Output_Areas, TS001Code_1, TS001Code_2, TS044Code_1, TS044Code_2, Age__Total, Age__Aged_85_years_and_over
FROM conflated
