"""A synthetic election with four constituencies, small enough to verify by hand.

Alpha changes winner and has one party that drops out and one that starts from zero votes. Beta has
a tie and no history. Gamma ends up unopposed. Delta keeps its winner, whose votes grow from 9 to 15.
"""

PAIR_SHEET = '''\
Constituency,Blue,Votes,"Gold,",Votes,Green,Votes,Red,Votes,None Of The Above,Votes,\
Ind Vote,Leader,Votes,Total
 alpha ,b1,400,o1,50,g1,0,r1,500,,30,20,r1,500,1000
GAMMA,b2,300,o2,withdrew,,,r2,100,,,0,b2,300,400
"""Delta""",b3,9,,,,NA,r3,8,,3,0,b3,9,20
No Total,b4,7,,,,,,,,,0,b4,7,
,b5,7,,,,,,,,,0,b5,7,7
'''

TRIPLET_SHEET = """\
Id,Name,Total,Blue,EVM Votes,PostalVotes,Green,EVM Votes,PostalVotes,Red,EVM Votes,PostalVotes,\
Nota,EVM Votes,PostalVotes,ALL  IND,EVM Votes,PostalVotes
1,Alpha,1200,b1,590,10,g1,120,,r1,445,5,,20,0,,10,0
2,beta,625,b6,300,0,g6,0,0,r6,290,10,,25,,,,
3,Gamma,500,,,,,,,r2,470,10,,20,,,,
4,Delta,25,b3,15,,,,,r3,,10,,,,,,
"""

RESULTS = [
    ("Alpha", 2016, "Blue", 400, 1000, "Red"),
    ("Alpha", 2016, "Gold", 50, 1000, "Red"),
    ("Alpha", 2016, "Green", 0, 1000, "Red"),
    ("Alpha", 2016, "Red", 500, 1000, "Red"),
    ("Gamma", 2016, "Blue", 300, 400, "Blue"),
    ("Gamma", 2016, "Red", 100, 400, "Blue"),
    ("Delta", 2016, "Blue", 9, 20, "Blue"),
    ("Delta", 2016, "Red", 8, 20, "Blue"),
    ("Alpha", 2021, "Blue", 600, 1200, "Blue"),
    ("Alpha", 2021, "Green", 120, 1200, "Blue"),
    ("Alpha", 2021, "Red", 450, 1200, "Blue"),
    ("Beta", 2021, "Blue", 300, 625, "Blue"),
    ("Beta", 2021, "Red", 300, 625, "Blue"),
    ("Gamma", 2021, "Red", 480, 500, "Red"),
    ("Delta", 2021, "Blue", 15, 25, "Blue"),
    ("Delta", 2021, "Red", 10, 25, "Blue"),
]

PARTY_GROUPS = [("Blue", "national"), ("Green", "regional"), ("Violet", "regional")]
